"""Ordered scans that do not put a whole group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incentives.sources.storage import materialize


def max_before(df: DataFrame, group: Sequence[str], order: str, value: str, name: str,
               block: int = 1 << 20) -> DataFrame:
    """Add ``name`` = the greatest ``value`` among rows of the same ``group``
    with a smaller ``order`` (null for the first row of a group).

    ``order`` must be an integer that is unique within a group, such as a
    topic offset.  Rows are cut into blocks of ``block`` consecutive order
    values: a window runs inside each block, and one small table of block
    maxima carries the maximum of all earlier blocks, so a group as large as
    a third of the data still spreads over many tasks.
    """
    blocked = materialize(df.withColumn("_blk", F.floor(F.col(order) / F.lit(block))))
    earlier = Window.partitionBy(*group, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    inner = blocked.withColumn("_in", F.max(value).over(earlier))
    earlier_blocks = Window.partitionBy(*group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        blocked.groupBy(*group, "_blk").agg(F.max(value).alias("_bm"))
        .withColumn("_carry", F.max("_bm").over(earlier_blocks))
        .drop("_bm")
    )
    return (
        inner.join(carry, [*group, "_blk"])
        .withColumn(name, F.greatest("_in", "_carry"))
        .drop("_blk", "_in", "_carry")
    )
