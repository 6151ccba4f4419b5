"""Data-quality audits of the order topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incentives.functions.days import micros_between, utc_day
from incentives.functions.text import ID_PATTERN, NAME_PATTERN
from incentives.operators.decode import CALL_COLUMNS, distinct_records, parse_messages
from incentives.operators.scans import max_before
from incentives.schema import KEYS, RECORD_KEY


def redelivered_records(messages: DataFrame) -> DataFrame:
    """Records the export delivered more than once, with their number of copies."""
    return (
        messages.groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def suspected_retry_duplicates(messages: DataFrame) -> DataFrame:
    """Groups of distinct records with equal topic, partition, timestamp and
    value bytes spanning two or more offsets: likely producer retries.

    Copies of a record share all of these, so counting distinct offsets per
    group counts records once; Spark plans it as one shuffle on the group.
    """
    return (
        messages.where(F.col("value").isNotNull())
        .groupBy("topic", "partition", "timestamp", "value")
        .agg(
            F.countDistinct("offset").alias("records"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
        )
        .where(F.col("records") >= 2)
    )


def late_arrivals(messages: DataFrame, lateness_us: int = 600_000_000, block: int = 1 << 20) -> DataFrame:
    """Records whose timestamp is more than ``lateness_us`` behind the
    greatest timestamp at lower offsets of the same topic partition."""
    records = distinct_records(messages.select(*RECORD_KEY, "timestamp"))
    scanned = max_before(records, ("topic", "partition"), "offset", "timestamp", "ahead", block)
    lag = micros_between(F.col("ahead"), F.col("timestamp"))
    return scanned.where(lag > lateness_us).select(*RECORD_KEY, "timestamp", lag.alias("lag_us"))


def off_console_records(calls: DataFrame) -> DataFrame:
    """Decoded records whose key the validating console could not have sent,
    with the first unclean field."""
    problem = (
        F.when(~F.col("Id").rlike(ID_PATTERN), F.lit("Id"))
        .when(~F.col("Name").rlike(NAME_PATTERN), F.lit("Name"))
        .when(~F.col("Surname").rlike(NAME_PATTERN), F.lit("Surname"))
    )
    return calls.withColumn("problem", problem).where(F.col("problem").isNotNull())


def nonpositive_records(calls: DataFrame) -> DataFrame:
    """Decoded calls with a count or amount at or below zero (refunds, corrections)."""
    return calls.where((F.col("NumberOfCalls") <= 0) | (F.col("TotalSales") <= 0)).select(*CALL_COLUMNS)


def reject_summary(quarantine: DataFrame) -> DataFrame:
    """Per UTC day of the record timestamp and reason: rejected records."""
    return (
        quarantine.groupBy(utc_day(F.col("timestamp")).alias("day"), "reason")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def with_arrivals(calls: DataFrame, arrivals: DataFrame, block: int = 1 << 20) -> DataFrame:
    """Add ``arrived_at`` from the broker's log of arrivals.

    A record missing from the log counts as arriving with the logged one
    before it in its topic partition; without such a one it stays null.
    """
    logged = calls.join(arrivals.select(*RECORD_KEY, "arrived_at").distinct(), list(RECORD_KEY), "left")
    return (max_before(logged, ("topic", "partition"), "offset", "arrived_at", "_before", block)
            .withColumn("arrived_at", F.coalesce("arrived_at", "_before")).drop("_before"))


def mark_late(calls: DataFrame, lateness_us: int = 600_000_000) -> DataFrame:
    """Add ``Date``, ``closed_at`` and ``late`` to calls with ``arrived_at``.

    A UTC day closes when a record arrives whose event time is at least
    ``lateness_us`` past the day's end; what arrives for it afterwards is late.
    A day still open has no ``closed_at``.
    """
    calls = calls.withColumn("Date", utc_day(F.col("EventTime")))
    # The newest day that a record closes: the one before the day of its event time less the lateness.
    reached = F.timestamp_micros(F.unix_micros("EventTime") - F.lit(lateness_us))
    firsts = calls.groupBy("Date", F.date_sub(utc_day(reached), 1).alias("_closes")).agg(F.min("arrived_at").alias("_at"))
    none = F.lit(None).cast("timestamp")
    days = firsts.select(F.inline(F.array(F.struct(F.col("_closes").alias("Date"), F.col("_at").alias("_at")),
                                          F.struct(F.col("Date"), none.alias("_at"))))).groupBy("Date").agg(F.min("_at").alias("_at"))
    # A record also closes all days before that one.  The table has one row for each calendar day, so it is broadcast.
    closed = days.select("Date", F.min("_at").over(Window.orderBy(F.desc("Date"))).alias("closed_at"))
    return (calls.join(F.broadcast(closed), "Date", "left")
            .withColumn("late", F.coalesce(F.col("arrived_at") > F.col("closed_at"), F.lit(False))))


def late_messages_dropped(marked: DataFrame) -> DataFrame:
    """The late ones of the calls that :func:`mark_late` returns, which a day-closing stream drops."""
    return marked.where("late").select(*CALL_COLUMNS, "Date", "arrived_at", "closed_at")


def undelivered_orders(orders: DataFrame, calls: DataFrame) -> DataFrame:
    """Accepted orders without a message on the topic.

    A message does not name its order, so orders and single calls are counted
    in groups of equal day, employee key and amount, in one aggregate.
    """
    group = (utc_day(F.col("EventTime")).alias("Date"), *KEYS, "TotalSales")
    sides = (orders.select(*group, F.lit(1).alias("_order"), F.lit(0).alias("_message"))
             .unionByName(calls.where("NumberOfCalls = 1").select(*group, F.lit(0).alias("_order"), F.lit(1).alias("_message"))))
    return (sides.groupBy("Date", *KEYS, "TotalSales")
            .agg(F.sum("_order").alias("submitted"), F.sum("_message").alias("received"))
            .withColumn("missing", F.col("submitted") - F.col("received")).where("missing > 0"))


def reject_rate_by_partition(messages: DataFrame) -> DataFrame:
    """Per UTC day of the record timestamp and topic partition: distinct
    records, rejected ones and their share, to spot a misbehaving producer.

    Copies are removed on the record key and status only, so the message
    text is not shuffled; both counts come from one aggregate.
    """
    parsed = parse_messages(messages).select(
        *RECORD_KEY, "timestamp", F.col("reason").isNotNull().alias("_rejected"))
    per_day = distinct_records(parsed).groupBy(
        utc_day(F.col("timestamp")).alias("day"), "topic", "partition"
    ).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("_rejected"), F.lit(1))).alias("rejected"),
    )
    return per_day.withColumn("rejected_share", (F.col("rejected") / F.col("records")).cast("double"))
