"""DuckDB SQL stating the expected result of jobs, used to test them.

Each ``<job>.sql`` file in this folder reads the raw tables as views named after them.
"""

from __future__ import annotations

from importlib import resources


def _load() -> dict[str, str]:
    out = {}
    for f in resources.files(__name__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text()
    return out


ORACLE_SQL: dict[str, str] = _load()
