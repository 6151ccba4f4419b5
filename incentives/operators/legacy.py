"""Migration audit: exact decimal bonuses against the old floating-point ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incentives.functions import codec
from incentives.functions.days import utc_day
from incentives.functions.money import decimal
from incentives.functions.text import strip_edges
from incentives.operators.bonus import settle
from incentives.operators.decode import distinct_records, parse_messages
from incentives.policy import STANDARD, BonusPolicy
from incentives.schema import KEYS, MONEY_SUM, RECORD_KEY

_RAW = T.DecimalType(38, 10)


def legacy_double_parity(messages: DataFrame, policy: BonusPolicy = STANDARD) -> DataFrame:
    """Daily report rows whose bonus differs from what double arithmetic pays.

    The old arithmetic kept amounts unrounded as doubles, summed them as
    doubles and rounded the commission of that double sum.  The double sum
    is modelled as the exact sum of the amounts as written, converted to the
    nearest double once, so the audit does not depend on summation order.
    Places are the exact ones; only the arithmetic is compared.
    """
    raw_amount = F.regexp_replace(strip_edges(F.get(codec.fields(F.col("text")), 4)), r"[dDfF]\z", "")
    calls = distinct_records(
        parse_messages(messages)
        .where(F.col("reason").isNull())
        .select(*RECORD_KEY, *KEYS, "NumberOfCalls", "TotalSales", F.col("timestamp").alias("EventTime"),
                decimal(raw_amount, _RAW).alias("_raw"))
    )
    totals = calls.groupBy(utc_day(F.col("EventTime")).alias("Date"), *KEYS).agg(
        F.sum("NumberOfCalls").cast("bigint").alias("NumberOfCalls"),
        F.sum("TotalSales").cast(MONEY_SUM).alias("TotalSales"),
        F.sum("_raw").alias("_raw"),
    )
    settled = settle(totals, policy)
    legacy_total = F.col("_raw").cast("double")
    legacy_bonus = F.round(F.round(legacy_total * F.lit(float(policy.rate)), 2) + F.col("Prize").cast("double"), 2)
    out = settled.select(
        "Date", *KEYS, "TotalSales", "Bonus",
        legacy_total.alias("LegacyTotalSales"),
        legacy_bonus.alias("LegacyBonus"),
    )
    difference = (F.col("Bonus") - F.col("LegacyBonus").cast(MONEY_SUM)).cast(MONEY_SUM)
    return out.withColumn("difference", difference).where(F.col("difference") != 0)
