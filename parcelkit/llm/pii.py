"""Personal data replaced by surrogates of the same type, format, script and gender.

A surrogate is an encryption of the entity that keeps its format: digits become
digits, vowels vowels of the same alphabet, and separators, country codes and the
endings of names (which carry gender) stay. Common given names become other given names of their
gender and script. With one key, an entity has the same surrogate in every document, and
different entities never share one.
"""

from __future__ import annotations

import hashlib
import hmac
import ipaddress
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelkit.session import ship_package

#: Characters that replace each other. Each alphabet keeps vowels apart from consonants.
CLASSES = (
    "0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "áàâäãåéèêëíìîïóòôöõøúùûü", "çćčđğłñńřśşšźżž",
    "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "ёєії", "ґђјљњћџ", "αεηιουω", "βγδζθκλμνξπρστφχψ", "άέήίόύώ",
    "աեէըիոօ", "բգդզթժլխծկհձղճմյնշչպջռսվտրցփքֆ",
)
TITLES = "Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Monsieur|Madame|Mme|Señora?|Sra?|Г-н|Г-жа|Κύριος|Κυρία"
#: Common given names by script and gender. They tell that a name follows, and replace each other.
GIVEN = (
    "Anna Maria Emma Julia Laura Sofia Elena Hannah Sarah Emily Jennifer Patricia Elizabeth Susan Karen Claudia Monika Ingrid Carmen Lucia",
    "James John Robert Michael David William Thomas Daniel Peter Joseph Richard Stefan Andreas Carlos Antonio Pierre Giovanni Lars Henrik Pavel",
    "Анна Мария Елена Ольга Наталья Татьяна Ирина Светлана Екатерина Юлия",
    "Александр Сергей Дмитрий Андрей Алексей Иван Михаил Николай Павел Владимир",
    "Μαρία Ελένη Κατερίνα Βασιλική Σοφία Αγγελική", "Γιώργος Γιάννης Δημήτρης Νίκος Κώστας Παναγιώτης",
)
_GIVEN = {name: (names.split(), i) for names in GIVEN for i, name in enumerate(names.split())}
STREETS = "Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Boulevard|Blvd|Court|Square|Terrace"
FIRST = {
    "email": r"(?<![\w.+-])[\w.+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.)+[A-Za-z]{2,24}\b",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "ipv6": r"(?<![\w:.])(?:[0-9A-Fa-f]{0,4}:){3,7}[0-9A-Fa-f]{0,4}(?![\w:])",
    "identity": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "address": rf"(?<![\w.,-])\d{{1,5}}[A-Za-z]? (?:\p{{Lu}}[\p{{L}}'-]+ ){{1,3}}(?:{STREETS})\b|\b\p{{Lu}}\p{{L}}+(?:straße|strasse|gasse|allee) \d{{1,4}}[a-z]?\b",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)",
    "card": r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?)\d{3}[ .-]?\d{4}(?!\w)|(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\w)|(?<![\w-])\d{3}[ .-]\d{3}[ .-]\d{4}(?![\w-])",
    "name": rf"\b(?:{TITLES})\.?\s+\K\p{{Lu}}[\p{{L}}'-]+(?:\s\p{{Lu}}[\p{{L}}'-]+){{0,2}}",
    "person": r"\b(?=\p{Lu})\L<given>(?: \p{Lu}\.)?(?: \p{Lu}[\p{L}'-]+){1,2}",
}
PATTERNS = {kind: regex.compile(p, given=list(_GIVEN)) if "<given>" in p else regex.compile(p) for kind, p in FIRST.items()}
MAY_HOLD = regex.compile(rf"[\d@]|\b(?:{TITLES})\b|\b(?=\p{{Lu}})\L<given> ", given=list(_GIVEN))
KEPT_OF_ADDRESS = regex.compile(rf"(?:{STREETS})$|(?:straße|strasse|gasse|allee)(?= )")

_ROUNDS = 6


def _places() -> dict[str, tuple[str, int]]:
    """The class of every letter and digit, and its place there.

    Those outside ``CLASSES`` are replaced by others of their script and case.
    """
    classes = [*CLASSES, *(chars.upper() for chars in CLASSES[1:])]
    listed = set("".join(classes))
    others = defaultdict(list)
    for c in map(chr, range(sys.maxunicode + 1)):
        kind = unicodedata.category(c)
        if kind in ("Lu", "Ll", "Lt", "Lo", "Nd") and c not in listed:
            others[kind, unicodedata.name(c, "").split(" ")[0]].append(c)
    alone = [c for chars in others.values() if len(chars) == 1 for c in chars]
    classes += ["".join(chars) for chars in (*others.values(), alone) if len(chars) > 1]
    return {c: (chars, i) for chars in classes for i, c in enumerate(chars)}


_PLACE = _places()


def _shuffled(values: list[int], sizes: list[int], tweak: str, key: bytes, sign: int = 1) -> list[int]:
    """A keyed one-to-one map of the numbers below ``sizes``, by a Feistel network; -1 undoes it."""
    half = (len(values) + 1) // 2
    values = list(values)
    for turn in range(_ROUNDS if len(values) > 1 else 1)[::sign]:
        side, other = (range(half), range(half, len(values))) if turn % 2 == 0 else (range(half, len(values)), range(half))
        known = f"{tweak}|{turn}|{sizes}|{[values[i] for i in other]}".encode()
        for n, i in enumerate(side):
            if n % 8 == 0:
                stream = hmac.digest(key, known + n.to_bytes(4), hashlib.sha256)
            values[i] = (values[i] + sign * int.from_bytes(stream[n % 8 * 4 :][:4])) % sizes[i]
    return values


def _replaced(values: list[int], sizes: list[int], tweak: str, key: bytes) -> list[int]:
    """A keyed one-to-one map of the numbers below ``sizes`` that leaves none as it is.

    The encrypted numbers are moved on and decrypted, so what comes back is never what went in.
    """
    if not values:
        return []
    moved = _shuffled(values, sizes, tweak, key)
    step = int.from_bytes(hmac.digest(key, f"{tweak}|step|{sizes}".encode(), hashlib.sha256)[:4])
    moved[0] = (moved[0] + 1 + step % (sizes[0] - 1)) % sizes[0]
    return _shuffled(moved, sizes, tweak, key, -1)


def _same_format(text: str, tweak: str, key: bytes, keep: range = range(0)) -> str:
    """``text`` with each known character replaced by one of its class, except at ``keep``."""
    at = [i for i, c in enumerate(text) if c in _PLACE and i not in keep]
    classes = [_PLACE[text[i]] for i in at]
    moved = _replaced([place for _, place in classes], [len(chars) for chars, _ in classes], tweak, key)
    out = list(text)
    for i, (chars, _), place in zip(at, classes, moved, strict=True):
        out[i] = chars[place]
    return "".join(out)


def _check_digit(digits: str) -> int:
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return -sum(d - 9 * (d > 9) for d in doubled) % 10


def _iban_rest(country: str, check: str, account: str) -> int:
    return int("".join(str(int(c, 36)) for c in account + country + check)) % 97


def _is_entity(kind: str, text: str) -> bool:
    """Whether what has the form of an account number or address is one."""
    if kind == "iban":
        compact = text.replace(" ", "")
        return _iban_rest(compact[:2], compact[2:4], compact[4:]) == 1
    if kind == "ipv6":  # ``ab::cd`` is more often code
        try:
            ipaddress.IPv6Address(text)
        except ValueError:
            return False
        return sum(map(bool, text.split(":"))) > 2
    return True


def _name(entity: str, key: bytes) -> str:
    if entity in _GIVEN:
        names, place = _GIVEN[entity]
        return names[_replaced([place], [len(names)], f"given|{names[0]}", key)[0]]
    new = entity
    while new == entity or new in _GIVEN:  # going on from a given name keeps the map one-to-one
        new = _same_format(new, "name", key, range(len(entity) - 1, len(entity)))
        if new == entity:
            break
    return new


def surrogate(kind: str, entity: str, key: bytes) -> str:
    """The replacement of ``entity``; one-to-one among entities of a kind."""
    if kind == "email":  # case doesn't tell addresses apart; the top-level domain stays
        end = entity.rindex(".")
        return _same_format(entity.lower()[:end], kind, key) + entity.lower()[end:]
    if kind == "ip":
        parts = [int(p) for p in entity.split(".")]
        return ".".join(map(str, _replaced(parts, [256] * 4, kind, key)))
    if kind == "ipv6":
        groups = [int(g, 16) for g in ipaddress.IPv6Address(entity).exploded.split(":")]
        return str(ipaddress.IPv6Address(":".join(f"{g:x}" for g in _replaced(groups, [1 << 16] * 8, kind, key))))
    if kind == "iban":  # the check digits are made to fit
        compact = entity.replace(" ", "")
        account = _same_format(compact[4:], kind, key)
        rest = iter(f"{compact[:2]}{98 - _iban_rest(compact[:2], '00', account):02d}{account}")
        return "".join(c if c == " " else next(rest) for c in entity)
    if kind == "address":  # the word for the street stays
        kept = KEPT_OF_ADDRESS.search(entity)
        return _same_format(entity, kind, key, range(*kept.span()))
    if kind == "card":  # a valid check digit stays valid
        digits = regex.sub(r"\D", "", entity)
        new = _same_format(digits[:-1], kind, key)
        last = int(digits[-1])
        new += chr(ord(digits[-1]) - last + (_check_digit(new) + last - _check_digit(digits[:-1])) % 10)
        rest = iter(new)
        return "".join(next(rest) if c.isdigit() else c for c in entity)
    if kind == "phone":
        code = regex.match(r"\+\d{1,3}(?=\D)", entity)
        return _same_format(entity, kind, key, range(code.end() if code else 0))
    return _name(entity, key) if kind == "name" else _same_format(entity, kind, key)


def _entities(text: str) -> Iterator[tuple[str, regex.Match]]:
    """Entities from left to right; where several begin together, the kind listed first."""
    ahead = {kind: pattern.search(text) for kind, pattern in PATTERNS.items()}
    while any(ahead.values()):
        kind, match = min(((k, m) for k, m in ahead.items() if m), key=lambda pair: pair[1].start())
        if not _is_entity(kind, match[0]):
            ahead[kind] = PATTERNS[kind].search(text, match.end())
            continue
        yield kind, match
        for other, next_ in ahead.items():
            if next_ and next_.start() < match.end():
                ahead[other] = PATTERNS[other].search(text, match.end())


def replace_entities(text: str, key: bytes) -> tuple[str, list[tuple[str, str, str]]]:
    """``text`` with surrogates, and ``(kind, entity, surrogate)`` of each entity replaced.

    A name introduced by a title or a common given name is replaced wherever its words stand in the text.
    """
    if not MAY_HOLD.search(text):
        return text, []
    found: list[tuple[str, str, str]] = []
    names: set[str] = set()

    parts, done = [], 0
    for kind, match in _entities(text):
        entity = match[0]
        if kind in ("name", "person"):
            names.update(word for word in entity.split() if word[-1] != ".")
            continue
        new = surrogate(kind, entity, key)
        if new in (entity, entity.lower()):  # only signs, such as _@-.com
            continue
        same = entity
        if kind == "ip":  # padded with zeros, an address is still the same one
            same = regex.sub(r"\b0+(?=\d)", "", entity)
        elif kind == "ipv6":
            same = str(ipaddress.IPv6Address(entity))
        elif kind == "email":
            same = entity.lower()
        found.append((kind, same, new))
        parts += text[done : match.start()], new
        done = match.end()
    text = "".join(parts) + text[done:]
    if names:

        def rename(match: regex.Match) -> str:
            found.append(("name", match[0], surrogate("name", match[0], key)))
            return found[-1][2]

        text = regex.sub(rf"\b(?:{'|'.join(map(regex.escape, sorted(names, key=len, reverse=True)))})\b", rename, text)
    return text, found


def _collide(docs: DataFrame, key: bytes) -> bool:
    """Whether two different entities of ``docs`` share a surrogate, or one is its own."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {pair for text in batch.column(0).to_pylist() if text for pair in replace_entities(text, key)[1]}
            if rows:
                yield pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)], ["kind", "entity", "surrogate"])

    found = docs.mapInArrow(pairs, "kind string, entity string, surrogate string")
    shared = found.groupBy("kind", "surrogate").agg(
        F.min("entity").alias("low"), F.max("entity").alias("high"), F.max(F.col("entity") == F.col("surrogate")).alias("same")
    )
    return not shared.where("low != high OR same").isEmpty()


def pseudonymize(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, the text with surrogates under ``text_col``, and ``n_replaced`` per row of ``docs``.

    Replaces e-mail, IP and street addresses, payment card, account (IBAN), identity and phone numbers,
    and names that follow a title or begin with a common given name. Other names stay. All entities of the corpus are checked for shared surrogates first; the key is
    varied until there are none. Null texts stay null, texts without entities stay as
    they are, repeated rows are treated each, and an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col), F.col(text_col).cast("string").alias(text_col))
    variant = 0
    while _collide(texts.select(text_col), used := hmac.digest(key, str(variant).encode(), hashlib.sha256)):
        variant += 1

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [(None, []) if text is None else replace_entities(text, used) for text in batch.column(1).to_pylist()]
            yield pa.record_batch(
                [batch.column(0), pa.array([t for t, _ in done], pa.string()), pa.array([len(f) for _, f in done], pa.int64())],
                [id_col, text_col, "n_replaced"],
            )

    return texts.mapInArrow(replace, texts.select("*").schema.add("n_replaced", "long"))
