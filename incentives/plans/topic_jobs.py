"""Jobs over the order topic: reading, decoding, quarantine and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from incentives.operators import approx, audits, decode, summaries
from incentives.plans import inputs
from incentives.schema import RECORD_KEY
from incentives.sources.storage import fresh_dir
from incentives.sources.topic import publish_messages, read_published, topic_records


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct topic record, bytes unchanged."""
    return decode.distinct_records(topic_records(inputs.topic(spark, tables_dir)))


def decode_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed calls of every well-formed record."""
    return inputs.calls(spark, tables_dir)


def malformed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine: undecodable records and the first rule each breaks."""
    return inputs.quarantine(spark, tables_dir)


def decode_calls_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode, failing the job on the first malformed record.  The result is
    written and read back, so a failure leaves no committed output."""
    out = fresh_dir(spark, "decoded-strict")
    decode.decode_calls_strict(inputs.topic(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def encode_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded calls re-encoded as canonical messages, published to a message
    folder and read back."""
    encoded = decode.encode_calls(inputs.calls(spark, tables_dir))
    out = fresh_dir(spark, "encoded-messages")
    publish_messages(encoded, out)
    return read_published(spark, out, "topic STRING, partition INT, offset BIGINT").select(
        *RECORD_KEY, "value", "timestamp"
    )


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and reason, how many distinct records could not be decoded."""
    return audits.reject_summary(inputs.quarantine(spark, tables_dir))


def reject_rate_by_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily share of undecodable records per topic partition."""
    return audits.reject_rate_by_partition(inputs.topic(spark, tables_dir))


def redelivered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records the export delivered more than once, with their number of copies."""
    return audits.redelivered_records(inputs.topic(spark, tables_dir))


def suspected_retry_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of records with identical bytes and timestamp at several offsets of one partition."""
    return audits.suspected_retry_duplicates(inputs.topic(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records more than 10 minutes behind the newest timestamp at lower offsets of their partition."""
    return audits.late_arrivals(inputs.topic(spark, tables_dir))


def off_console_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded records whose key the validating console could not have sent."""
    return audits.off_console_records(inputs.calls(spark, tables_dir))


def nonpositive_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded calls with a count or amount at or below zero (refunds, corrections)."""
    return audits.nonpositive_records(inputs.calls(spark, tables_dir))


def name_variants_per_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee IDs reported under two or more name spellings, which split their totals."""
    return summaries.name_variants_per_id(inputs.calls(spark, tables_dir))


def approx_active_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct employees active each UTC day.
    Copies of a record cannot change it, so they stay."""
    return approx.approx_active_employees(decode.decode_calls(inputs.topic(spark, tables_dir), dedupe=False))


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily median, 90th and 99th percentile of single order amounts."""
    return approx.approx_order_value_quantiles(inputs.calls(spark, tables_dir))


def approx_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee IDs that carry an outsized share of all decoded records."""
    return approx.heavy_hitters(inputs.calls(spark, tables_dir))


def late_messages_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that arrived after a day-closing stream with 10 minutes of lateness had closed their day."""
    return audits.late_messages_dropped(inputs.marked_calls(spark, tables_dir))
