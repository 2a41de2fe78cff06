"""Column-level helpers for the parcel job, all built from Spark's own functions.

They stay inside whole-stage code generation; none of them calls Python per row.
ANSI mode is assumed on, so lookups use ``get``/``try_cast`` rather than
indexing or casts that throw.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegerType

# Java regex: Unicode-aware white space at either end of a string.
_OUTER_WS = r"(?U)^\s+|\s+$"
_WS_RUN = r"(?U)\s+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove white space of any script from both ends (``trim`` removes only spaces)."""
    return F.regexp_replace(_col(c), _OUTER_WS, "")


def collapse_ws(c: Column | str) -> Column:
    """Collapse runs of white space to one space and strip both ends."""
    return strip_ws(F.regexp_replace(_col(c), _WS_RUN, " "))


def clean_parcel_id(c: Column | str) -> Column:
    """Keep only decimal digits of any script and capital ``X``, in order.

    Leading zeros stay; lower-case ``x`` is dropped; NULL stays NULL and an id
    with nothing left becomes ''. Cleaning a cleaned id changes nothing.
    """
    return F.regexp_replace(_col(c), r"[^\p{Nd}X]", "")


def parse_year(c: Column | str) -> Column:
    """Year text to INT: outer white space removed, then one or more ASCII digits, else NULL."""
    s = strip_ws(c)
    return F.when(s.rlike(r"^[0-9]+$"), s.try_cast(IntegerType()))


def page_url(base: str, parcel: Column | str, year: Column | str) -> Column:
    """``<base>parcel/view/<parcel>/<year>``; NULL when either part is NULL."""
    prefix = base if base.endswith("/") else base + "/"
    return F.concat(F.lit(prefix + "parcel/view/"), _col(parcel), F.lit("/"), _col(year))


def value_after_label(c: Column | str, label: str) -> Column:
    """Text between the first and second occurrence of ``label`` (or to the end), stripped.

    NULL when the cell is NULL or the label does not occur; '' when the label is
    followed by nothing.
    """
    text = _col(c)
    rest = F.substr(text, F.instr(text, label) + F.lit(len(label)))
    return F.when(has_label(text, label), strip_ws(F.substring_index(rest, label, 1)))


def has_label(c: Column | str, label: str) -> Column:
    """Whether ``label`` occurs in the text (NULL for a NULL cell)."""
    return F.instr(_col(c), label) > 0


def code_before_dash(c: Column | str, label: str) -> Column:
    """Cut the text at its first ``-``, then take what follows ``label``.

    ``Property Class 0040 - Improved`` gives ``0040``.
    """
    return value_after_label(F.substring_index(_col(c), "-", 1), label)


def amount_after_currency(c: Column | str) -> Column:
    """Text after the first ``$``; NULL without one; thousands commas stay."""
    return value_after_label(c, "$")


def strip_currency(c: Column | str) -> Column:
    """Strip ``$`` from both ends only: ``-$5.00`` is unchanged."""
    return F.regexp_replace(_col(c), r"^\$+|\$+$", "")


def to_decimal(c: Column | str, dtype: DataType) -> Column:
    """Amount text to a decimal: outer white space, ``$`` and ``,`` removed; NULL if not a number.

    Rounds half away from zero to the type's scale.
    """
    return F.regexp_replace(strip_ws(c), r"[$,]", "").try_cast(dtype)


def typed_text(c: Column | str, dtype: str) -> Column:
    """Text as a value of the named Spark type; NULL when it does not fit.

    Integers are ASCII digits only, dates are written ``MM/DD/YYYY``, decimals as in
    :func:`to_decimal`.
    """
    name = dtype.replace(" ", "").lower()
    if name == "string":
        return _col(c)
    if name.startswith("decimal"):
        precision, scale = re.fullmatch(r"decimal\((\d+),(\d+)\)", name).groups()
        return to_decimal(c, DecimalType(int(precision), int(scale)))
    if name in ("int", "integer"):
        return parse_year(c)
    if name == "date":
        iso = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z"
        return F.when(_col(c).rlike(iso), F.regexp_replace(_col(c), iso, "$3-$1-$2").try_cast("date"))
    return strip_ws(c).try_cast(name)


def owner_key(c: Column | str) -> Column:
    """Owner name normalised for grouping: upper case, white space runs collapsed, trimmed."""
    return collapse_ws(F.upper(_col(c)))


def decimal_text(c: Column | str) -> Column:
    """A value as text; decimals keep plain notation at their scale."""
    return _col(c).cast("string")
