"""Cheap approximate monitoring aggregates for very large topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incentives.functions.days import utc_day
from incentives.sources.storage import materialize


def approx_active_employees(calls: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day, a HyperLogLog++ estimate of distinct employee keys.

    Keys come from a comma split, so joining them with commas is one-to-one.
    """
    key = F.concat_ws(",", "Id", "Name", "Surname")
    return calls.groupBy(utc_day(F.col("EventTime")).alias("Date")).agg(
        F.approx_count_distinct(key, rsd).cast("double").alias("active_estimate")
    )


def approx_order_value_quantiles(calls: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day, the exact record count and approximate 50th, 90th and
    99th percentiles of single order amounts (rank error about n/accuracy)."""
    q = F.percentile_approx("TotalSales", [0.5, 0.9, 0.99], accuracy)
    return (
        calls.groupBy(utc_day(F.col("EventTime")).alias("Date"))
        .agg(F.count(F.lit(1)).alias("records"), q.alias("_q"))
        .select("Date", "records", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
    )


def heavy_hitters(calls: DataFrame, threshold: float = 0.019) -> DataFrame:
    """Ids whose share of all records reaches ``threshold``.

    Counting per Id uses partial aggregation, so a hot Id costs one row per
    input split.  The per-Id counts are materialized once; the total is
    their sum (a scalar subquery over them), so the calls are read once.
    """
    per_id = materialize(calls.groupBy("Id").agg(F.count(F.lit(1)).alias("_n")))
    total = per_id.agg(F.sum("_n")).scalar()
    return (
        per_id.select("Id", (F.col("_n") / total).cast("double").alias("share_estimate"))
        .where(F.col("share_estimate") >= threshold)
    )
