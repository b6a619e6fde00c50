"""Consecutive ids in request order, computed in parallel.

A database sequence hands out 1, 2, 3, ... in insert order.  A global
``row_number()`` would do the same in one task, and
``monotonically_increasing_id()`` leaves gaps that depend on partitioning.
Instead:

1. range-partition the rows on the ordering key and sort each partition;
2. checkpoint the result to the shared checkpoint folder, so the partition
   boundaries (sampled by the range partitioner) stay fixed if an executor
   is lost and work is recomputed;
3. count rows per partition: one number per partition reaches the driver;
4. id = start + rows in earlier partitions + position within the partition.

The result depends only on the key order, never on how the input was split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.session import checkpoint_root


def _target_partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    spark = df.sparkSession
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def number_rows(df: DataFrame, order_by: list[str], start_after: int | Column = 0, id_col: str = "id",
                partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = start_after + 1, 2, ... in ascending order of ``order_by``.

    ``order_by`` must be unique per row.  ``start_after`` is the last id
    already used (a number or a one-value literal column).
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = _target_partitions(df, partitions)
    keys = [F.col(k).asc() for k in order_by]
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    ranged = ranged.checkpoint(eager=True)

    placed = ranged.withColumn("_part", F.spark_partition_id()) \
        .withColumn("_pos", F.monotonically_increasing_id())
    counts = {r["_part"]: r["cnt"] for r in
              placed.groupBy("_part").agg(F.count(F.lit(1)).alias("cnt")).collect()}
    offsets, running = {}, 0
    for part in sorted(counts):
        offsets[part] = running
        running += counts[part]
    if offsets:
        offset_map = F.create_map(*[x for part, off in sorted(offsets.items())
                                    for x in (F.lit(part), F.lit(off).cast("bigint"))])
        offset = F.element_at(offset_map, F.col("_part"))
    else:
        offset = F.lit(0).cast("bigint")
    # monotonically_increasing_id puts the partition index in the upper 31
    # bits and the row's position within the partition in the lower 33.
    position = F.col("_pos") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    start = start_after if isinstance(start_after, Column) else F.lit(int(start_after))
    return placed.withColumn(id_col, start.cast("bigint") + offset + position + F.lit(1)) \
        .drop("_part", "_pos")


def assign_ids(requests: DataFrame, start_after: int, order_by: str = "seq") -> DataFrame:
    """(seq, id): every distinct request numbered after ``start_after`` in request order."""
    distinct = requests.select(order_by).distinct()
    return number_rows(distinct, [order_by], start_after).select(order_by, "id")
