"""Dense sequential numbering of rows in a global order, without one big task.

``row_number()`` over an unpartitioned window moves every row into a single
task. Here the rows are range-partitioned by the sort, numbered inside each
partition by ``monotonically_increasing_id`` and shifted by the row counts of
the partitions before them. Only one count per partition travels to the
offset computation, so the broadcast table is bounded by the partition count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kindred.operators.storage import checkpointed

_PARTITION_SHIFT = 33  # monotonically_increasing_id keeps the partition id above bit 33


def sequential_index(df: DataFrame, order: list[Column], name: str, kind: str = "int") -> DataFrame:
    """Add ``name`` = 0..n-1 following ``order`` (which must be a total order).

    More than 2^31 rows need the ``kind`` ``"long"``.
    """
    numbered = checkpointed(
        df.orderBy(*order).withColumn("_seq", F.monotonically_increasing_id())
    )
    part = F.shiftright(F.col("_seq"), _PARTITION_SHIFT)
    sizes = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")
    )
    local = F.col("_seq") - F.shiftleft(F.col("_part"), _PARTITION_SHIFT)
    return (
        numbered.withColumn("_part", part)
        .join(F.broadcast(starts), "_part")
        .select(*[F.col(c) for c in df.columns], (F.col("_start") + local).cast(kind).alias(name))
    )


def running_total(df: DataFrame, order: list[Column], weight_col: str, name: str) -> DataFrame:
    """Add ``name`` = sum of ``weight_col`` over every row up to this one in ``order``.

    Like ``sequential_index``, the global order is a range partitioning; each
    partition sums its own rows and starts from the totals of the partitions
    before it, so no task ever holds more than one partition.
    """
    numbered = checkpointed(
        df.orderBy(*order).withColumn("_seq", F.monotonically_increasing_id())
    )
    part = F.shiftright(F.col("_seq"), _PARTITION_SHIFT)
    sums = numbered.groupBy(part.alias("_part")).agg(F.sum(weight_col).alias("_w"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("_part", F.coalesce(F.sum("_w").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_part").orderBy("_seq").rowsBetween(Window.unboundedPreceding, 0)
    return (
        numbered.withColumn("_part", part)
        .join(F.broadcast(starts), "_part")
        .select(*[F.col(c) for c in df.columns],
                (F.col("_start") + F.sum(weight_col).over(within)).alias(name))
    )
