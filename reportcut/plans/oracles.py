"""DuckDB statements stating what some jobs return.

Each ``<job>.sql`` file beside this module is a DuckDB query over the input
tables registered as views under their names (``credit_reports``,
``partners``, ``load_ledger``), for the job's default parameters.  Tests
compare the Spark job with it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent / "sql"


def oracle_statements() -> dict[str, str]:
    """Job name to DuckDB SQL, for every job that has a statement."""
    if not _HERE.is_dir():
        return {}
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
