"""Validate and clean typed order forms; turn accepted orders into calls.

Each checked field is cleaned by its own rule and becomes null when invalid;
``errors`` lists the failing fields, so accepted and rejected forms split
exactly and every form lands on one side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incentives.functions import text
from incentives.functions.codec import encode
from incentives.functions.money import amount_to_cents

NAME_FIELDS = ("Name", "Surname", "ClientName", "ClientSurname")
CHECKED_FIELDS = ("Id", "Name", "Surname", "ClientName", "ClientSurname", "ClientEmail", "OrderValue")
# Mantissa of an amount that has a non-zero digit (the exponent cannot make it zero).
_NONZERO_MANTISSA = r"\A[+]?[0-9]*\.?[0-9]*[1-9]"


def order_value(raw) -> F.Column:
    """Trimmed, finite, strictly positive amount rounded half-up to cents
    (the sign is checked before rounding, so ``0.004`` gives 0.00)."""
    trimmed = text.strip_edges(raw)
    positive = trimmed.rlike(_NONZERO_MANTISSA)
    return F.when(positive, amount_to_cents(trimmed))


def clean_ids(entries: DataFrame) -> DataFrame:
    return entries.select("entry_id", text.clean_id(F.col("Id")).alias("Id"))


def clean_names(entries: DataFrame) -> DataFrame:
    return entries.select("entry_id", *[text.clean_name(F.col(c)).alias(c) for c in NAME_FIELDS])


def validate_emails(entries: DataFrame) -> DataFrame:
    return entries.select("entry_id", text.valid_email(F.col("ClientEmail")).alias("ClientEmail"))


def clean_order_values(entries: DataFrame) -> DataFrame:
    return entries.select("entry_id", order_value(F.col("OrderValue")).alias("OrderValue"))


def validate_orders(entries: DataFrame, keep=("EventTime",)) -> DataFrame:
    """Every form with its cleaned fields, ``errors`` (failing fields in
    form order) and ``accepted``.  Columns in ``keep`` are passed through."""
    cleaned = {
        "Id": text.clean_id(F.col("Id")),
        **{c: text.clean_name(F.col(c)) for c in NAME_FIELDS},
        "ClientEmail": text.valid_email(F.col("ClientEmail")),
        "OrderValue": order_value(F.col("OrderValue")),
    }
    out = entries.select("entry_id", *[cleaned[c].alias(c) for c in CHECKED_FIELDS], *keep)
    errors = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in CHECKED_FIELDS]))
    return out.withColumn("errors", errors).withColumn("accepted", F.size("errors") == 0)


def orders_to_calls(validated: DataFrame) -> DataFrame:
    """One call per accepted form: its cleaned key, 1 call and the order value."""
    return validated.where("accepted").select(
        "entry_id", "Id", "Name", "Surname",
        F.lit(1).cast("int").alias("NumberOfCalls"),
        F.col("OrderValue").alias("TotalSales"),
        "EventTime",
    )


def order_messages(calls: DataFrame) -> DataFrame:
    """The topic message of each accepted order: ``value`` and ``timestamp``."""
    return calls.select(
        "entry_id",
        encode(F.col("Id"), F.col("Name"), F.col("Surname"), F.col("NumberOfCalls"), F.col("TotalSales"))
        .alias("value"),
        F.col("EventTime").alias("timestamp"),
    )


def rejected_orders(validated: DataFrame) -> DataFrame:
    """The quarantine of order intake: rejected forms with their errors."""
    return validated.where(~F.col("accepted")).select("entry_id", "errors")


def intake_reject_summary(validated: DataFrame) -> DataFrame:
    """Failures per checked field, plus ``any`` for rejected forms, in one
    aggregate pass; fields without failures report 0."""
    counts = validated.agg(
        *[F.count(F.when(F.array_contains("errors", c), F.lit(1))).alias(c) for c in CHECKED_FIELDS],
        F.count(F.when(~F.col("accepted"), F.lit(1))).alias("any"),
    )
    return counts.unpivot([], [*CHECKED_FIELDS, "any"], "field", "entries")
