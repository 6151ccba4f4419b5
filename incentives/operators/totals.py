"""Call and sales totals per employee, over all time or per day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incentives.functions.days import local_day
from incentives.schema import KEYS, MONEY_SUM


def _sums():
    return (
        F.sum("NumberOfCalls").cast("bigint").alias("NumberOfCalls"),
        F.sum("TotalSales").cast(MONEY_SUM).alias("TotalSales"),
    )


def employee_totals(calls: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """One row per employee key with the sums of calls and sales.

    A partial aggregate runs before the shuffle, so a hot employee arrives
    at its reducer as one row per input split, not one per message.
    """
    return calls.groupBy(*keys).agg(*_sums())


def with_day(calls: DataFrame, tz: str = "UTC", name: str = "Date") -> DataFrame:
    """Add the calendar day of ``EventTime`` in zone ``tz``."""
    return calls.withColumn(name, local_day(F.col("EventTime"), tz))


def daily_totals(calls: DataFrame, keys: Sequence[str] = KEYS, tz: str = "UTC") -> DataFrame:
    """One row per day and employee key with at least one call."""
    return with_day(calls, tz).groupBy("Date", *keys).agg(*_sums())
