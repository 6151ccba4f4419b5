"""Jobs over the raw order forms: validation, intake and backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from incentives.operators import audits, bonus, cleansing, intake_audits, repeats, totals
from incentives.plans import inputs
from incentives.sources.storage import fresh_dir
from incentives.sources.topic import publish_messages, read_published


def validate_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every form cleaned field by field, with its errors; rejected forms are
    also written to a quarantine table.  Returns the split read back."""
    validated = cleansing.validate_orders(inputs.entries(spark, tables_dir), keep=())
    out = fresh_dir(spark, "validated-orders")
    validated.write.partitionBy("accepted").parquet(out)
    return spark.read.schema(validated.schema).parquet(out).select(*validated.columns)


def clean_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed employee IDs cleaned to upper-case letters, or null when invalid."""
    return cleansing.clean_ids(inputs.entries(spark, tables_dir))


def clean_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed employee and client names cleaned to one capitalized ASCII word, or null."""
    return cleansing.clean_names(inputs.entries(spark, tables_dir))


def validate_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client e-mail addresses kept unchanged when they match the console pattern, else null."""
    return cleansing.validate_emails(inputs.entries(spark, tables_dir))


def clean_order_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed order values as positive amounts in cents, or null when invalid."""
    return cleansing.clean_order_values(inputs.entries(spark, tables_dir))


def orders_to_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One call per accepted order form, credited to its employee."""
    return cleansing.orders_to_calls(cleansing.validate_orders(inputs.entries(spark, tables_dir)))


def order_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every form, write rejects with their errors to a quarantine,
    and publish one message per accepted form to a message folder; returns
    the published messages read back."""
    validated = cleansing.validate_orders(inputs.entries(spark, tables_dir))
    out = fresh_dir(spark, "order-intake")
    # One pass writes both sides; the accepted side is then published.
    validated.write.partitionBy("accepted").parquet(f"{out}/validated")
    split = spark.read.schema(validated.schema).parquet(f"{out}/validated")
    cleansing.rejected_orders(split).write.parquet(f"{out}/quarantine")
    messages = cleansing.order_messages(cleansing.orders_to_calls(split))
    publish_messages(messages, f"{out}/messages")
    return read_published(spark, f"{out}/messages", "entry_id BIGINT").select("entry_id", "value", "timestamp")


def intake_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many forms fail each checked field, plus how many are rejected."""
    return cleansing.intake_reject_summary(cleansing.validate_orders(inputs.entries(spark, tables_dir), keep=()))


def report_from_order_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill the daily report from the accepted forms, without the topic."""
    calls = cleansing.orders_to_calls(cleansing.validate_orders(inputs.entries(spark, tables_dir)))
    return bonus.daily_report(totals.daily_totals(calls))


def undelivered_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted orders whose message never reached the topic, so that nobody is paid for them."""
    return audits.undelivered_orders(orders_to_calls(spark, tables_dir), inputs.calls(spark, tables_dir))


def repeated_order_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forms submitted again within 10 seconds with equal content, and their run's first form."""
    return repeats.repeated_order_forms(inputs.entries(spark, tables_dir))


def mistyped_employee_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee IDs on forms that look like slips of a well-used ID."""
    return intake_audits.mistyped_employee_ids(inputs.entries(spark, tables_dir))


def shared_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the clients of any two employees overlap."""
    return intake_audits.shared_clients(inputs.entries(spark, tables_dir))
