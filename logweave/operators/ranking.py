"""Dense global positions without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned and sorted by the order (a distributed
sort), numbered inside each partition, and shifted by the row counts of the
partitions before them.  Only one row per partition is ever gathered.

The sorted, numbered rows are checkpointed to the shared checkpoint folder
first, so the partition counts and the rows they shift come from the same
materialised data even if an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.operators.joins import bounded_broadcast, reliable_checkpoint

_PART_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def global_position(
    df: DataFrame, order: list[Column], name: str = "position", within: str | None = None
) -> DataFrame:
    """Add ``name``: the 1-based place of each row in ``order``.

    With ``within`` (a column that must lead ``order``, with few distinct
    values), positions restart at 1 for each value of that column.
    """
    sorted_df = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    sorted_df = reliable_checkpoint(sorted_df)
    sorted_df = sorted_df.withColumn("_part", F.shiftright("_mid", _PART_SHIFT))
    parts = sorted_df.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first")
    )
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.withColumn("_offset", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
    # One row per partition of the sort: bounded by the partition count, not the data.
    pos = sorted_df.join(F.broadcast(offsets.select("_part", "_first", "_offset")), "_part")
    pos = pos.withColumn(name, F.col("_mid") - F.col("_first") + F.col("_offset") + 1)
    if within is not None:
        starts = pos.groupBy(within).agg(F.min(name).alias("_start"))
        pos = pos.join(bounded_broadcast(starts), within, "left").withColumn(
            name, F.col(name) - F.col("_start") + 1
        )
    return pos.drop("_mid", "_part", "_first", "_offset", "_start")
