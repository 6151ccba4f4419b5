"""Streaming jobs over the order topic and the order forms."""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from incentives.functions.days import utc_day
from incentives.operators import bonus, cleansing, ranking
from incentives.operators.decode import (QUARANTINE_COLUMNS, decode_calls, distinct_records, malformed_messages,
                                         parse_messages)
from incentives.operators.totals import employee_totals
from incentives.policy import STANDARD, BonusPolicy
from incentives.schema import DAILY_TOTALS, KEYS, MONEY_SUM, RECORD_KEY
from incentives.sources.reports import PARTITION, read_parquet_or_empty, write_daily_report, write_partitioned_table
from incentives.sources.versions import Version, current_version, publish, version_before
from incentives.streaming.seen import remember, without_seen

LATENESS = "10 minutes"
"""Allowed lateness of event time before a day closes."""
MOST_CHANGES = 16
"""The open day's totals are merged into one folder when more batches than this have changed them."""
TASK_RECORDS = 1_000_000
"""Copies are looked for among about so many records at a time, however large a batch is."""

TOTALS = T.StructType([*[T.StructField(k, T.StringType()) for k in KEYS], T.StructField("NumberOfCalls", T.LongType()),
                       T.StructField("TotalSales", MONEY_SUM)])
SNAPSHOT = T.StructType([T.StructField("Position", T.IntegerType()), *TOTALS.fields])
CHANGES = T.StructType([*DAILY_TOTALS.fields, T.StructField("batch_id", T.LongType())])


def _read_folders(spark: SparkSession, folders: list[str] | None, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def _start_each_once(messages: DataFrame, handle: Callable[[DataFrame, Callable[[DataFrame], DataFrame], int], None],
                     checkpoint: str, trigger: dict | None, dedupe: bool) -> StreamingQuery:
    """Start a stream that handles every record once, however late a copy of it comes.

    ``handle`` takes a micro-batch, a function that leaves out what earlier
    batches held, and the batch's number.  The records handled are kept as an
    index in the checkpoint folder, one bit each, so no record is ever dropped
    for its age.  A Kafka topic delivers each offset once; its streams can
    pass ``dedupe=False`` and need no index.
    """
    index = f"{checkpoint}/seen-records"

    def run(batch: DataFrame, batch_id: int) -> None:
        fresh = (lambda records: without_seen(records, batch, index, batch_id)) if dedupe else (lambda records: records)
        handle(batch, fresh, batch_id)
        if dedupe:
            remember(batch, index, batch_id)

    return _trigger(messages.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint), trigger).start()


def _distinct_in_batch(records: DataFrame, batch: DataFrame) -> DataFrame:
    """:func:`distinct_records` of a micro-batch, in tasks that do not grow with it.

    Records are dealt out by their key first: copies are few, so looking for
    them in each part of the input would hold all its records for nothing.
    """
    tasks = batch.count() // TASK_RECORDS
    more = [tasks] if tasks > int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []
    return distinct_records(records.repartition(*more, *RECORD_KEY))


def running_totals(before: DataFrame, calls: DataFrame) -> DataFrame:
    """All-time call and sales sums per employee: those ``before`` and the ``calls`` that came since."""
    columns = [*KEYS, "NumberOfCalls", "TotalSales"]
    return employee_totals(before.select(*columns).unionByName(calls.select(*columns)))


def start_live_leaderboard(messages: DataFrame, snapshot_dir: str, checkpoint: str, top: int | None = None,
                           trigger: dict | None = None, view: str | None = None,
                           dedupe: bool = True) -> StreamingQuery:
    """Running all-time totals per employee, republished after every batch
    as a sorted snapshot table (the ``top`` places only, when given).

    Each batch adds its calls to the totals of the snapshot before it, so the
    totals are stored once, one row per employee, and a restart goes on from
    the newest snapshot.  With ``view``, the snapshot is also registered as
    the global temporary view ``global_temp.<view>``.
    """
    def publish_snapshot(batch: DataFrame, fresh: Callable[[DataFrame], DataFrame], batch_id: int) -> None:
        spark = batch.sparkSession
        before = version_before(spark, snapshot_dir, batch_id)
        folder = f"{snapshot_dir}/{batch_id}-{uuid.uuid4().hex}"
        running_totals(_read_folders(spark, before.parts.get("totals"), TOTALS),
                       fresh(decode_calls(batch, dedupe=dedupe))).write.parquet(f"{folder}/totals")
        totals = _read_folders(spark, [f"{folder}/totals"], TOTALS)
        if top is None:
            ranked = ranking.leaderboard(totals, reuse=False)
        else:
            ranked = ranking.top_places(totals, top, by=(), name="Position")
        ranked.select(*SNAPSHOT.fieldNames()).write.parquet(f"{folder}/leaderboard")
        publish(spark, snapshot_dir, Version(batch_id, {"totals": [f"{folder}/totals"], "leaderboard": [f"{folder}/leaderboard"]}),
                before)
        if view:
            leaderboard_snapshot(spark, snapshot_dir).createOrReplaceGlobalTempView(view)

    return _start_each_once(messages, publish_snapshot, checkpoint, trigger, dedupe)


def day_calls(messages: DataFrame, lateness: str = LATENESS, dedupe: bool = True, tz: str = "UTC") -> DataFrame:
    """Decoded calls tagged with their day window, each record once.

    Days are cut at midnight in zone ``tz``: event times are shifted to that
    zone's wall clock before the watermark and the one-day window (which
    Spark aligns to midnight of the shifted clock).  Copies are removed per
    (record key, day window).  The day window carries the event-time
    watermark, so a record is dropped as late only once its day has closed
    (the greatest event time is ``lateness`` past the day's end), and the
    keys of a day leave the state store when it closes.
    """
    event = F.col("timestamp") if tz.upper() == "UTC" else F.from_utc_timestamp(F.col("timestamp"), tz)
    calls = (
        parse_messages(messages).where(F.col("reason").isNull())
        .select(*RECORD_KEY, *KEYS, "NumberOfCalls", "TotalSales", event.alias("EventTime"))
        .withWatermark("EventTime", lateness)
        .withColumn("_day", F.window("EventTime", "1 day"))
    )
    return calls.dropDuplicates([*RECORD_KEY, "_day"]) if dedupe else calls


def leaderboard_snapshot(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The latest leaderboard published by :func:`start_live_leaderboard`
    (no rows before the first batch).  Only its own folder is opened."""
    return _read_folders(spark, current_version(spark, snapshot_dir).parts.get("leaderboard"), SNAPSHOT)


def daily_window_totals(calls: DataFrame) -> DataFrame:
    """Per day and employee; the day is the date of the window's start."""
    return (
        calls.groupBy("_day", *KEYS)
        .agg(F.sum("NumberOfCalls").cast("bigint").alias("NumberOfCalls"),
             F.sum("TotalSales").cast(MONEY_SUM).alias("TotalSales"))
        .select(utc_day(F.col("_day.start")).alias("Date"), *KEYS, "NumberOfCalls", "TotalSales")
    )


def start_live_daily_totals(messages: DataFrame, totals_dir: str, checkpoint: str, lateness: str = LATENESS,
                            trigger: dict | None = None, dedupe: bool = True, tz: str = "UTC") -> StreamingQuery:
    """Per-day running totals, for :func:`newest_daily_totals` to read.

    Update mode emits the changed rows with their new totals, which each batch
    adds as a folder for each day.  Once a newer day has begun, a day's
    folders are merged into one that holds each employee once.  A new
    ``checkpoint`` numbers batches anew, so it needs a new ``totals_dir``.
    """
    daily = daily_window_totals(day_calls(messages, lateness, dedupe, tz))

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = version_before(spark, totals_dir, batch_id)
        batch.persist()
        changed = [r[0].isoformat() for r in batch.select("Date").distinct().collect()]
        days = _add_folders(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), changed, totals_dir, before.parts)
        batch.unpersist()
        newest = max(days, default=None)
        scattered = [d for d, folders in days.items() if len(folders) > (MOST_CHANGES if d == newest else 1)]
        if scattered:
            rows = _newest_rows(_read_folders(spark, [f for d in scattered for f in days[d]], CHANGES))
            days = _add_folders(rows, scattered, totals_dir, {d: f for d, f in days.items() if d not in scattered})
        publish(spark, totals_dir, Version(batch_id, days), before)

    writer = daily.writeStream.outputMode("update").foreachBatch(add).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def _add_folders(rows: DataFrame, days: list[str], totals_dir: str, parts: dict[str, list[str]]) -> dict[str, list[str]]:
    """Write the rows of ``days`` as a folder for each, and add these to the folders that the days have."""
    if not days:
        return parts
    folder = f"{totals_dir}/{uuid.uuid4().hex}"
    write_partitioned_table(rows, folder)
    return parts | {d: [*parts.get(d, []), f"{folder}/{PARTITION}={d}"] for d in days}


def _newest_rows(changes: DataFrame) -> DataFrame:
    """The last change of every day and employee."""
    newest = F.max_by(F.struct("NumberOfCalls", "TotalSales", "batch_id"), "batch_id")
    return changes.groupBy("Date", *KEYS).agg(newest.alias("_newest")).select("Date", *KEYS, "_newest.*")


def newest_daily_totals(spark: SparkSession, totals_dir: str, last_day: bool = False) -> DataFrame:
    """The newest running totals of every day and employee, or of the ``last_day`` alone (no rows before the first batch).

    A day that has closed is one folder, read as it is.
    """
    days = current_version(spark, totals_dir).parts
    if last_day and days:
        days = {max(days): days[max(days)]}
    whole = _read_folders(spark, [f[0] for f in days.values() if len(f) == 1], CHANGES)
    changed = _read_folders(spark, [x for f in days.values() if len(f) > 1 for x in f], CHANGES)
    return whole.unionByName(_newest_rows(changed)).select(*DAILY_TOTALS.fieldNames())


def settle_running_day(spark: SparkSession, totals_dir: str, report_dir: str, policy: BonusPolicy = STANDARD) -> None:
    """On demand, report the current day from its running totals, without decoding its messages again.

    ``totals_dir`` is kept by :func:`start_live_daily_totals`, which can go on
    running.  Only the current day's folder of ``report_dir`` is replaced.
    """
    write_daily_report(bonus.daily_report(newest_daily_totals(spark, totals_dir, last_day=True), policy), report_dir)


def start_close_days(messages: DataFrame, report_dir: str, checkpoint: str, policy: BonusPolicy = STANDARD,
                     lateness: str = LATENESS, trigger: dict | None = None, dedupe: bool = True,
                     tz: str = "UTC", closed_dir: str | None = None) -> StreamingQuery:
    """Close each UTC day once the watermark passes its end: rank it, pay
    the bonuses and write its report folder.

    Append mode emits a day's rows exactly once, all in one batch, so the
    batch holds complete days to rank.  The write replaces only those days,
    so a retried batch rewrites its own days and nothing else.  With
    ``closed_dir``, the closed days are also listed there.
    """
    daily = daily_window_totals(day_calls(messages, lateness, dedupe, tz))

    def close(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        if not batch.isEmpty():
            write_daily_report(bonus.daily_report(batch, policy, reuse=False), report_dir)
            if closed_dir:
                _write_batch(batch.select("Date").distinct(), closed_dir, batch_id)
        batch.unpersist()

    writer = (daily.writeStream.outputMode("append").foreachBatch(close)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def start_quarantine(messages: DataFrame, quarantine_dir: str, checkpoint: str,
                     trigger: dict | None = None, dedupe: bool = True) -> StreamingQuery:
    """Append undecodable records, each once, to a quarantine folder."""
    def write(batch: DataFrame, fresh: Callable[[DataFrame], DataFrame], batch_id: int) -> None:
        _write_batch(fresh(malformed_messages(batch, dedupe)).select(*QUARANTINE_COLUMNS), quarantine_dir, batch_id)

    return _start_each_once(messages, write, checkpoint, trigger, dedupe)


def _write_batch(df: DataFrame, path: str, batch_id: int, by: Sequence[str] = ()) -> None:
    """Replace the folders of one batch: idempotent when the batch is retried."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by, "batch_id").parquet(path))


def start_decode(messages: DataFrame, calls_dir: str, quarantine_dir: str, checkpoint: str,
                 trigger: dict | None = None, dedupe: bool = True) -> StreamingQuery:
    """Decode the topic into a typed call table and a quarantine, each record
    once; each batch is decoded once for both."""
    def split(batch: DataFrame, fresh: Callable[[DataFrame], DataFrame], batch_id: int) -> None:
        ok = F.col("reason").isNull()
        # Only the quarantine keeps a message's text.
        parsed = parse_messages(batch).withColumn("text", F.when(~ok, F.col("text")))
        parsed = fresh(_distinct_in_batch(parsed, batch) if dedupe else parsed).persist()
        _write_batch(parsed.where(ok).select(*RECORD_KEY, *KEYS, "NumberOfCalls", "TotalSales",
                                             F.col("timestamp").alias("EventTime")), calls_dir, batch_id)
        _write_batch(parsed.where(~ok).select(*RECORD_KEY, F.col("text").alias("value"), "timestamp", "reason"),
                     quarantine_dir, batch_id)
        parsed.unpersist()

    return _start_each_once(messages, split, checkpoint, trigger, dedupe)


def start_archive(messages: DataFrame, archive_dir: str, checkpoint: str,
                  trigger: dict | None = None, dedupe: bool = True) -> StreamingQuery:
    """Archive every record unchanged, once, in a table partitioned by UTC day and, inside it, by batch."""
    def write(batch: DataFrame, fresh: Callable[[DataFrame], DataFrame], batch_id: int) -> None:
        records = batch.select(*RECORD_KEY, "value", "timestamp")
        records = fresh(_distinct_in_batch(records, batch) if dedupe else records)
        _write_batch(records.withColumn("day", utc_day(F.col("timestamp"))).hint("rebalance", "day"), archive_dir, batch_id, ["day"])

    return _start_each_once(messages, write, checkpoint, trigger, dedupe)


def start_order_intake(entries: DataFrame, messages_dir: str, quarantine_dir: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Validate forms as they arrive: accepted ones are published as call
    messages, rejected ones go to the quarantine with their errors."""
    validated = cleansing.validate_orders(entries)

    def route(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        _write_batch(cleansing.order_messages(cleansing.orders_to_calls(batch))
                     .withColumn("value", F.col("value").cast("binary")), messages_dir, batch_id)
        _write_batch(cleansing.rejected_orders(batch), quarantine_dir, batch_id)
        batch.unpersist()

    writer = validated.writeStream.foreachBatch(route).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def serve_close_days(messages: DataFrame, quarantine_messages: DataFrame, report_dir: str, quarantine_dir: str,
                     checkpoint_root: str, stop_requested: Callable[[], bool], policy: BonusPolicy = STANDARD,
                     pause_seconds: float = 60.0, dedupe: bool = True, report_open_days: bool = False) -> None:
    """The long-running day-closing service: close and pay days as the
    watermark passes them and quarantine malformed records, until a stop is
    requested.

    The service takes what has arrived, commits it, and then looks for a stop
    request, so a stop never cuts a batch short.  A failure of either query
    ends the service with that query's error.  A restart with the same
    ``checkpoint_root`` resumes after the last committed batch.  ``messages``
    and ``quarantine_messages`` are two reads of the same topic stream.

    With ``report_open_days``, a stop also reports the days that are still
    open, from all their records so far; a later report of a day replaces it.
    Their running totals are kept under ``checkpoint_root``.
    """
    totals_dir, closed_dir = f"{checkpoint_root}/totals", f"{checkpoint_root}/closed-days"
    while not stop_requested():
        # Every query is waited for, also after another has failed.
        with ExitStack() as running:
            running.callback(wait, start_close_days(messages, report_dir, f"{checkpoint_root}/days", policy, dedupe=dedupe,
                                                    closed_dir=closed_dir))
            running.callback(wait, start_quarantine(quarantine_messages, quarantine_dir, f"{checkpoint_root}/quarantine",
                                                    dedupe=dedupe))
            if report_open_days:
                running.callback(wait, start_live_daily_totals(messages, totals_dir, f"{checkpoint_root}/open-days", dedupe=dedupe))
        if not stop_requested():
            time.sleep(pause_seconds)
    if report_open_days:
        spark = messages.sparkSession
        closed = read_parquet_or_empty(spark, closed_dir, T.StructType([T.StructField("Date", T.DateType())]))
        still_open = newest_daily_totals(spark, totals_dir).join(closed, "Date", "left_anti")
        write_daily_report(bonus.daily_report(still_open, policy), report_dir)


def stop_file(path: str) -> Callable[[], bool]:
    """A stop request that is a marker file on a local or mounted path."""
    return lambda: os.path.exists(path)


def wait(query: StreamingQuery) -> None:
    """Block until an ``availableNow`` run has consumed everything, then
    surface any failure."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
