"""Streaming jobs run over the exported topic until it is consumed.

Each job reads its table as a stream, runs with ``availableNow`` on a fresh
checkpoint (so a rerun with the same checkpoint would resume, not repeat)
and returns what its sink holds afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incentives.plans import inputs
from incentives.schema import CALLS, QUARANTINE
from incentives.sources.reports import read_daily_report, read_parquet_or_empty
from incentives.sources.storage import fresh_dir, table_path
from incentives.sources.tables import read_order_entry_stream
from incentives.sources.topic import read_message_stream
from incentives.streaming import jobs


ARCHIVE = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("value", T.BinaryType()),
    T.StructField("timestamp", T.TimestampType()), T.StructField("day", T.DateType()),
])
PUBLISHED = T.StructType([
    T.StructField("entry_id", T.LongType()), T.StructField("value", T.BinaryType()),
    T.StructField("timestamp", T.TimestampType()),
])


def _topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_message_stream(spark, table_path(tables_dir, inputs.TOPIC))


def live_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leaderboard snapshot after the whole topic has streamed through;
    malformed records go to a quarantine stream beside it."""
    out = fresh_dir(spark, "live-leaderboard")
    board = jobs.start_live_leaderboard(_topic_stream(spark, tables_dir), f"{out}/snapshot", f"{out}/_cp_board")
    bad = jobs.start_quarantine(_topic_stream(spark, tables_dir), f"{out}/quarantine", f"{out}/_cp_quarantine")
    jobs.wait(board)
    jobs.wait(bad)
    return jobs.leaderboard_snapshot(spark, f"{out}/snapshot")


def live_top_five(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top five of the live leaderboard after the whole topic has streamed through."""
    out = fresh_dir(spark, "live-top-five")
    jobs.wait(jobs.start_live_leaderboard(_topic_stream(spark, tables_dir), f"{out}/snapshot", f"{out}/_cp",
                                          top=5))
    return jobs.leaderboard_snapshot(spark, f"{out}/snapshot")


def live_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-day running totals per employee, kept current by a stream."""
    out = fresh_dir(spark, "live-daily-totals")
    jobs.wait(jobs.start_live_daily_totals(_topic_stream(spark, tables_dir), f"{out}/totals", f"{out}/_cp"))
    return jobs.newest_daily_totals(spark, f"{out}/totals")


def settle_running_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current day's report, settled on demand from the running totals that a stream keeps."""
    out = fresh_dir(spark, "running-day")
    jobs.wait(jobs.start_live_daily_totals(_topic_stream(spark, tables_dir), f"{out}/totals", f"{out}/_cp"))
    jobs.settle_running_day(spark, f"{out}/totals", f"{out}/report")
    return read_daily_report(spark, f"{out}/report")


def close_days_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports of the days the stream has closed (the open last day is absent)."""
    out = fresh_dir(spark, "close-days")
    topic = _topic_stream(spark, tables_dir)
    days = jobs.start_close_days(topic, f"{out}/reports", f"{out}/_cp_days")
    bad = jobs.start_quarantine(_topic_stream(spark, tables_dir), f"{out}/quarantine", f"{out}/_cp_quarantine")
    jobs.wait(days)
    jobs.wait(bad)
    return read_daily_report(spark, f"{out}/reports")


def quarantine_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undecodable records routed by a stream to the quarantine, each once."""
    out = fresh_dir(spark, "quarantine-stream")
    jobs.wait(jobs.start_quarantine(_topic_stream(spark, tables_dir), f"{out}/quarantine", f"{out}/_cp"))
    return read_parquet_or_empty(spark, f"{out}/quarantine", QUARANTINE)


def decode_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed call table a decoding stream writes, each record once."""
    out = fresh_dir(spark, "decode-stream")
    jobs.wait(jobs.start_decode(_topic_stream(spark, tables_dir), f"{out}/calls", f"{out}/quarantine",
                                f"{out}/_cp"))
    return read_parquet_or_empty(spark, f"{out}/calls", CALLS)


def archive_topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic record archived once by a stream into a day-partitioned table."""
    out = fresh_dir(spark, "topic-archive")
    jobs.wait(jobs.start_archive(_topic_stream(spark, tables_dir), f"{out}/archive", f"{out}/_cp"))
    return read_parquet_or_empty(spark, f"{out}/archive", ARCHIVE)


def order_intake_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages published by the streaming order intake, each accepted form once."""
    out = fresh_dir(spark, "order-intake-stream")
    entries = read_order_entry_stream(spark, table_path(tables_dir, inputs.ORDER_ENTRIES))
    jobs.wait(jobs.start_order_intake(entries, f"{out}/messages", f"{out}/quarantine", f"{out}/_cp"))
    return (read_parquet_or_empty(spark, f"{out}/messages", PUBLISHED)
            .select("entry_id", F.col("value").cast("string").alias("value"), "timestamp"))


