"""Decode order messages into typed calls, quarantine the rest, encode back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incentives.functions import codec
from incentives.schema import KEYS, RECORD_KEY
from incentives.sources.topic import publish_messages

CALL_COLUMNS = (*RECORD_KEY, *KEYS, "NumberOfCalls", "TotalSales", "EventTime")
QUARANTINE_COLUMNS = (*RECORD_KEY, "value", "timestamp", "reason")


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per topic record: copies of a (topic, partition, offset) count once.

    Copies are exact, so removing equal rows keeps one per record key.  A
    whole-row ``distinct`` is a hash aggregate (map-side, then one shuffle);
    rows already hash-partitioned by the record key are not shuffled again.
    """
    return records.distinct()


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the message text, the five typed fields and ``reason`` (null when
    the message decodes) to every row.  No row is dropped.

    The split and the typed fields are their own projections, so each row
    is split and parsed once however many columns read them.  The fields
    come out of a one-row ``inline``: a filter on them cannot be pushed
    below it, so a later ``reason`` filter never re-runs the decoding.
    """
    texts = messages.select(*RECORD_KEY, "timestamp", codec.message_text(F.col("value")).alias("text"))
    split = texts.withColumn("_parts", codec.fields(F.col("text")))
    typed = split.select("*", *[c.alias(n) for n, c in codec.typed_fields(F.col("_parts")).items()])
    cols = codec.decoded_fields(F.col("_parts"), F.col("text"), F.col("_calls"), F.col("_sales"))
    return typed.select(
        *RECORD_KEY, "text", "timestamp",
        F.inline(F.array(F.struct(*[c.alias(n) for n, c in cols.items()]))),
    )


def decode_calls(messages: DataFrame, dedupe: bool = True, on_error: str = "quarantine") -> DataFrame:
    """Typed calls for every message that decodes.

    With ``on_error="quarantine"`` malformed messages are left out (see
    :func:`malformed_messages`); with ``"fail"`` the first one fails the job.
    ``EventTime`` is the record timestamp.  With ``dedupe`` the copies of one
    record are removed after decoding, so only the narrow typed rows shuffle.
    """
    if on_error == "fail":
        return decode_calls_strict(messages)
    if on_error != "quarantine":
        raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")
    calls = (
        parse_messages(messages)
        .where(F.col("reason").isNull())
        .select(*RECORD_KEY, *KEYS, "NumberOfCalls", "TotalSales", F.col("timestamp").alias("EventTime"))
    )
    return distinct_records(calls) if dedupe else calls


def malformed_messages(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """The quarantine: every record that does not decode, with its text and
    the first rule it breaks (``field_count``, ``calls`` or ``sales``)."""
    bad = (
        parse_messages(messages)
        .where(F.col("reason").isNotNull())
        .select(*RECORD_KEY, F.col("text").alias("value"), "timestamp", "reason")
    )
    return distinct_records(bad) if dedupe else bad


def decode_calls_strict(messages: DataFrame) -> DataFrame:
    """Like :func:`decode_calls`, but evaluating the result fails the job on
    the first malformed record, with an error that names the broken rule."""
    parsed = parse_messages(messages)
    message = F.concat(
        F.lit("malformed message ("), F.col("reason"), F.lit(") at "),
        F.col("topic"), F.lit("/"), F.col("partition").cast("string"), F.lit("/"),
        F.col("offset").cast("string"),
    )
    checked = parsed.where(
        F.when(F.col("reason").isNull(), F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))
    )
    calls = checked.select(
        *RECORD_KEY, *KEYS, "NumberOfCalls", "TotalSales", F.col("timestamp").alias("EventTime")
    )
    return distinct_records(calls)


def encode_calls(calls: DataFrame) -> DataFrame:
    """Canonical message text for typed calls: ``value`` and ``timestamp``,
    keeping the record key.  Decoding ``value`` gives the same fields back.

    The format has no quoting, so a call with a null field or a key that
    contains a comma cannot be written; such a row fails the job instead of
    publishing a message that would decode differently.
    """
    unencodable = F.col("NumberOfCalls").isNull() | F.col("TotalSales").isNull()
    for k in KEYS:
        unencodable = unencodable | F.col(k).isNull() | F.col(k).contains(",")
    checked = calls.where(
        F.when(~unencodable, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("call cannot be encoded: "), F.to_json(F.struct(*KEYS)))).cast("boolean"))
    )
    return checked.select(
        *RECORD_KEY,
        codec.encode(F.col("Id"), F.col("Name"), F.col("Surname"), F.col("NumberOfCalls"),
                     F.col("TotalSales")).alias("value"),
        F.col("EventTime").alias("timestamp"),
    )


def publish_calls(calls: DataFrame, path: str | None = None, format: str = "parquet",
                  options: dict | None = None) -> None:
    """Encode typed calls and publish them as messages to a topic or folder."""
    publish_messages(encode_calls(calls).select("value", "timestamp"), path, format, options)
