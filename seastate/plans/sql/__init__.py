"""Reference SQL (DuckDB dialect) stating what some queries return.

Each file is named after the query it describes and runs over views
named after the input tables.  Files whose names start with ``_`` are
shared fragments (lists of common table expressions); a query file pulls
one in with ``{{name}}``, so every returned statement is self-contained.
The tests compare each query with its reference.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def expand_fragments(text: str, depth: int = 0) -> str:
    """Replace every ``{{name}}`` in ``text`` by the shared fragment ``_name.sql``."""
    if depth > 8:
        raise ValueError("fragments nest too deeply")
    return _INCLUDE.sub(
        lambda m: expand_fragments((_HERE / f"_{m.group(1)}.sql").read_text().strip(), depth + 1), text)


def reference_sql(name: str) -> str:
    return expand_fragments((_HERE / f"{name}.sql").read_text())


def reference_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))
