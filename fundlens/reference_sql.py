"""Reference SQL that restates, for DuckDB, what a query returns.

Each ``sql/{query}.sql`` file beside the code of a query is an independent
statement of that query over views named after the tables; tests compare the
Spark job with it.  A file may embed another query's statement with a
``/*include:name*/`` marker.
"""

from __future__ import annotations

import re
from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_INCLUDE = re.compile(r"/\*include:([a-z_]+)\*/")


def _files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(_ROOT.glob("*/sql/*.sql"))}


def _expand(name: str, files: dict[str, Path], seen: tuple[str, ...] = ()) -> str:
    if name in seen:
        raise ValueError(f"include cycle through {name}")
    text = files[name].read_text(encoding="utf-8")
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return _INCLUDE.sub(lambda m: _expand(m.group(1), files, seen + (name,)), body)


def reference_sql() -> dict[str, str]:
    """Query name to its reference SQL, includes expanded."""
    files = _files()
    return {name: _expand(name, files) for name in files}
