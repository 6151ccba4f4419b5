"""The inputs every job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from incentives.operators.audits import mark_late, with_arrivals
from incentives.operators.decode import decode_calls, malformed_messages
from incentives.operators.totals import daily_totals
from incentives.sources.storage import materialize, table_path
from incentives.sources.tables import read_arrivals, read_order_entries, read_policies, read_settle_requests
from incentives.sources.topic import read_messages

TOPIC = "call_messages"
ARRIVALS = "message_arrivals"
ORDER_ENTRIES = "order_entries"
POLICIES = "bonus_policies"
REQUESTS = "settle_requests"


def topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_messages(spark, table_path(tables_dir, TOPIC))


def calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_calls(topic(spark, tables_dir))


def arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_arrivals(spark, table_path(tables_dir, ARRIVALS))


def marked_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded calls, each marked as late or not for a stream that closes days."""
    return mark_late(materialize(with_arrivals(calls(spark, tables_dir), arrivals(spark, tables_dir))))


def quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return malformed_messages(topic(spark, tables_dir))


def daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_totals(calls(spark, tables_dir))


def entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_order_entries(spark, table_path(tables_dir, ORDER_ENTRIES))


def policies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_policies(spark, table_path(tables_dir, POLICIES))


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_settle_requests(spark, table_path(tables_dir, REQUESTS))
