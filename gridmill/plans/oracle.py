"""Expected-result SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file computes the same result as the query of that
name over the input tables registered as views under their table names. The
tests compare the two.
"""

from __future__ import annotations

import re
from importlib import resources


def _load() -> dict[str, str]:
    folder = resources.files("gridmill.plans") / "sql"
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    # A query's name in braces, alone on its line, stands for that query.
    return {name: re.sub(r"(?m)^  \{(\w+)\}$", lambda m: out[m[1]], sql) for name, sql in out.items()}


ORACLE_SQL: dict[str, str] = _load()
