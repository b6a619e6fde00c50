"""Runnable jobs: each reads a data folder of the shop's tables and returns a DataFrame.

Every job takes ``(spark, data_dir)`` plus optional parameters and returns a
lazy DataFrame; the caller decides when to run it.  Jobs that write take an
optional ``store_root``; without it they work in a new folder below the
session's shared checkpoint folder.
"""

from pathlib import Path

_HERE = Path(__file__).parent


def sql_restatements() -> dict[str, str]:
    """SQL (DuckDB dialect) restating jobs whose result plain SQL can state.

    Keyed by job name; each statement reads the tables as views under their
    table names.  Tests compare every job with its statement.
    """
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
