"""Double submissions of order forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incentives.functions.days import micros_between
from incentives.sources.storage import materialize

CONTENT = ("Id", "Name", "Surname", "ClientName", "ClientSurname", "ClientEmail", "Description", "OrderValue")
"""Fields that make two forms the same order (raw text, null equal to null)."""


def repeated_order_forms(entries: DataFrame, window_us: int = 10_000_000, block_us: int = 3_600_000_000) -> DataFrame:
    """Forms whose previous form of equal content came at most ``window_us``
    earlier, with the gap and the first form of the unbroken run.

    Groups of equal content are cut into time blocks, so one very common
    content (say, an all-empty form) does not land in a single task: the
    previous form and the current run's first form are carried across block
    boundaries through small per-block summary tables.
    """
    # Equal content is identified by the SHA-256 of a one-to-one encoding of
    # the fields (JSON quotes text and writes null bare), so shuffles carry 32
    # bytes instead of descriptions of any length.
    content_key = F.unhex(F.sha2(F.to_json(F.array(*[F.col(c) for c in CONTENT])), 256))
    group = ["_k"]
    order = [F.col("EventTime"), F.col("entry_id")]
    e = materialize(entries.select("entry_id", "EventTime", content_key.alias("_k"))
                    .withColumn("_blk", F.floor(F.unix_micros("EventTime") / F.lit(block_us))))
    w = Window.partitionBy(*group, "_blk").orderBy(*order)

    # Last form of every block, and the last form of the block before it.
    blocks = e.groupBy(*group, "_blk").agg(F.max_by(F.struct("EventTime", "entry_id"),
                                                    F.struct("EventTime", "entry_id")).alias("_last"))
    wb = Window.partitionBy(*group).orderBy("_blk")
    blocks = blocks.withColumn("_prev_block_last", F.lag("_last").over(wb))

    prev = F.coalesce(F.lag(F.struct("EventTime", "entry_id")).over(w), F.col("_prev_block_last"))
    steps = (
        e.join(blocks.select(*group, "_blk", "_prev_block_last"), [*group, "_blk"])
        .withColumn("_prev", prev)
        .withColumn("gap_us", micros_between(F.col("EventTime"), F.col("_prev.EventTime")))
        .withColumn("_start", F.col("_prev").isNull() | (F.col("gap_us") > window_us))
    )
    # First form of the run: the last run start at or before the form; a
    # block whose first forms continue a run takes it from earlier blocks.
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = materialize(steps.withColumn(
        "_local_first", F.last(F.when(F.col("_start"), F.col("entry_id")), ignorenulls=True).over(upto)))
    starts = steps.groupBy(*group, "_blk").agg(
        F.max_by(F.when(F.col("_start"), F.col("entry_id")),
                 F.when(F.col("_start"), F.struct("EventTime", "entry_id"))).alias("_block_start")
    )
    wc = Window.partitionBy(*group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = starts.withColumn("_carry", F.last("_block_start", ignorenulls=True).over(wc))
    return (
        steps.where(~F.col("_start"))
        .join(carried.select(*group, "_blk", "_carry"), [*group, "_blk"])
        .select(
            "entry_id",
            F.coalesce(F.col("_local_first"), F.col("_carry")).alias("first_entry_id"),
            F.col("gap_us").cast("bigint").alias("gap_us"),
        )
    )
