"""Joins and key helpers shared by the operators of this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.session import checkpoint_root

#: A table of at most so many narrow rows is sent to every executor.
BROADCAST_ROWS = 100_000


def kept(df: DataFrame) -> DataFrame:
    """Written once to the shared checkpoint folder: lineage ends there, and a lost executor costs no earlier work."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def join_measured(rows: DataFrame, narrow: DataFrame, on, how: str = "inner",
                  broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join ``rows`` with a narrow table that ``kept`` returned.

    Up to ``broadcast_rows`` rows it is broadcast.  Beyond that both sides are
    plain shuffles, which adaptive execution splits where a key is skewed; it
    could not do so if an aggregation stood between shuffle and join.
    """
    few = narrow.limit(broadcast_rows + 1).count() <= broadcast_rows
    return rows.join(F.broadcast(narrow) if few else narrow, on, how)


def text_key(text: Column | str = "text") -> Column:
    """Tells apart texts that share a document id."""
    return F.xxhash64(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def same(left: DataFrame, right: DataFrame, names: list[str]) -> Column:
    """Join condition that also matches NULL keys."""
    condition = F.lit(True)
    for name in names:
        condition = condition & left[name].eqNullSafe(right[name])
    return condition
