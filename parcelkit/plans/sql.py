"""SQL statements of report results, for checking the Spark plans against another engine.

Each ``sql/<report>.sql`` file states, in plain SQL over the input tables
(registered as views under their table names), what one report returns. Only
reports whose result plain SQL can state are covered; reports that parse HTML
are checked against hand-written pages instead.
"""

from __future__ import annotations

import os

_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def statements() -> dict[str, str]:
    out = {}
    if os.path.isdir(_DIR):
        for f in sorted(os.listdir(_DIR)):
            if f.endswith(".sql"):
                with open(os.path.join(_DIR, f), encoding="utf-8") as fh:
                    out[f[:-4]] = fh.read()
    return out
