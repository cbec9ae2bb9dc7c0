"""DuckDB SQL stating the expected result of jobs, for testing them.

Each <job>.sql file is the body of one job's check; feed_load.sql holds the
common steps (archive selection, header binding, validation, dedup) as CTEs
that the bodies build on.  The tables are expected as views named like the
feed tables.
"""

from __future__ import annotations

from importlib import resources

_PRELUDE = "feed_load.sql"


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(name).read_text(encoding="utf-8")


def oracle_queries() -> dict[str, str]:
    """job name -> complete DuckDB query."""
    prelude = _read(_PRELUDE).strip().rstrip(";")
    out = {}
    for entry in sorted(resources.files(__name__).iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql") and entry.name != _PRELUDE:
            body = entry.read_text(encoding="utf-8").strip().rstrip(";")
            out[entry.name[:-4]] = f"{prelude}\n{body}"
    return out
