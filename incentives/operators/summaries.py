"""Payroll and monitoring summaries over totals and settled days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incentives.functions.days import month_start
from incentives.operators.ranking import rank_order, top_places
from incentives.policy import STANDARD, BonusPolicy
from incentives.schema import KEYS, MONEY, MONEY_SUM
from incentives.sources.storage import materialize


def _money_sum(c: str):
    return F.sum(c).cast(MONEY_SUM)


def daily_payout_summary(settled: DataFrame) -> DataFrame:
    """Per day: employees paid, calls, sales, commission, prizes and bonus."""
    return settled.groupBy("Date").agg(
        F.count(F.lit(1)).alias("employees"),
        F.sum("NumberOfCalls").cast("bigint").alias("calls"),
        _money_sum("TotalSales").alias("sales"),
        _money_sum("Commission").alias("commission"),
        _money_sum("Prize").alias("prizes"),
        _money_sum("Bonus").alias("bonus"),
    )


def unpaid_prize_pool(daily: DataFrame, policy: BonusPolicy = STANDARD) -> DataFrame:
    """Per day: employees, the prizes that places 1..min(k, employees) took,
    and the rest of the pool."""
    per_day = daily.groupBy("Date").agg(F.count(F.lit(1)).alias("employees"))
    if policy.k == 0:
        paid = F.lit(0).cast(MONEY)
    else:
        taken = F.slice(policy.prize_array(), 1, F.least(F.col("employees"), F.lit(policy.k)).cast("int"))
        paid = F.aggregate(taken, F.lit(0).cast(MONEY_SUM), lambda acc, x: (acc + x).cast(MONEY_SUM)).cast(MONEY)
    return per_day.select(
        "Date", "employees", paid.alias("paid"), (F.lit(policy.pool).cast(MONEY) - paid).cast(MONEY).alias("unpaid")
    )


def prize_winners(settled: DataFrame) -> DataFrame:
    """One row per day and filled prize place."""
    return settled.where(F.col("Place").isNotNull()).select(
        "Date", "Place", *KEYS, "TotalSales", "Prize"
    )


def tie_audit(daily: DataFrame, k: int = STANDARD.k, keys: Sequence[str] = KEYS) -> DataFrame:
    """Prize boundaries p = 1..k where places p and p+1 have equal sales, and
    whether calls or the key decided between them."""
    top = materialize(top_places(daily, k + 1, ("Date",), keys))
    upper = top.where(F.col("Place") <= k).alias("u")
    lower = top.alias("l")
    pairs = upper.join(
        lower,
        (F.col("u.Date") == F.col("l.Date")) & (F.col("l.Place") == F.col("u.Place") + 1)
        & (F.col("u.TotalSales") == F.col("l.TotalSales")),
    )
    return pairs.select(
        F.col("u.Date").alias("Date"), F.col("u.Place").alias("Place"),
        *[F.col(f"u.{c}").alias(c) for c in keys],
        *[F.col(f"l.{c}").alias(f"runner_{c}") for c in keys],
        F.col("u.TotalSales").alias("TotalSales"),
        F.when(F.col("u.NumberOfCalls") != F.col("l.NumberOfCalls"), F.lit("calls"))
        .otherwise(F.lit("key")).alias("decided_by"),
    )


def employee_prize_history(settled: DataFrame) -> DataFrame:
    """Per employee who ever placed in the prizes: prize days, first places,
    best place and prize money."""
    won = settled.where(F.col("Place").isNotNull())
    return won.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("prize_days"),
        F.count(F.when(F.col("Place") == 1, F.lit(1))).alias("first_places"),
        F.min("Place").cast("int").alias("best_place"),
        _money_sum("Prize").alias("prizes"),
    )


def monthly_bonus_statement(settled: DataFrame) -> DataFrame:
    """Per calendar month and employee: the payroll statement."""
    return settled.withColumn("Month", month_start(F.col("Date"))).groupBy("Month", *KEYS).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("NumberOfCalls").cast("bigint").alias("NumberOfCalls"),
        _money_sum("TotalSales").alias("TotalSales"),
        _money_sum("Commission").alias("Commission"),
        _money_sum("Prize").alias("Prizes"),
        _money_sum("Bonus").alias("Bonus"),
        F.count("Place").alias("prize_days"),
    )


def month_to_date_sales(daily: DataFrame) -> DataFrame:
    """Each employee's running sales within the calendar month (a window of
    at most 31 rows per employee and month)."""
    w = (Window.partitionBy(*KEYS, month_start(F.col("Date"))).orderBy("Date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select(
        "Date", *KEYS, "TotalSales", F.sum("TotalSales").over(w).cast(MONEY_SUM).alias("MonthToDate")
    )


def report_preview(report: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` report rows, earliest day first, in place order.

    ``orderBy(...).limit(n)`` plans a distributed top-n (each task keeps its
    best ``n`` rows); only those reach the final numbering.
    """
    order = [F.col("Date").asc(), *rank_order()]
    head = report.orderBy(*order).limit(n)
    return head.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("Row"),
        *KEYS, "NumberOfCalls", "TotalSales", "Bonus", "Date",
    )


def name_variants_per_id(calls: DataFrame) -> DataFrame:
    """Ids that occur with two or more distinct (Name, Surname) pairs.

    Two aggregates instead of a distinct count: the first collapses each
    spelling (partial aggregation absorbs a hot Id), the second counts them.
    """
    spellings = calls.groupBy("Id", "Name", "Surname").agg(F.count(F.lit(1)).alias("n"))
    return (
        spellings.groupBy("Id")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").cast("bigint").alias("records"))
        .where(F.col("variants") >= 2)
    )


def policy_cost_summary(what_if: DataFrame, policies: DataFrame) -> DataFrame:
    """Per policy: days with report rows, commission, prizes and bonus; all 0 without report rows."""
    costs = what_if.groupBy("policy_id").agg(
        F.countDistinct("Date").alias("days"),
        _money_sum("Commission").alias("commission"),
        _money_sum("Prize").alias("prizes"),
        _money_sum("Bonus").alias("bonus"),
    )
    none = {c: F.coalesce(c, F.lit(0).cast(costs.schema[c].dataType)) for c in costs.columns[1:]}
    return policies.select("policy_id").join(costs, "policy_id", "left").withColumns(none)


def employee_day_trend(ranked: DataFrame) -> DataFrame:
    """Each employee's day next to their previous active day: sales, place
    and the change in both (a positive ``PlaceChange`` is a move up).

    The window holds one employee's active days, which the calendar bounds.
    """
    w = Window.partitionBy(*KEYS).orderBy("Date")
    prev_sales, prev_place = F.lag("TotalSales").over(w), F.lag("Place").over(w)
    return ranked.select(
        "Date", *KEYS, "TotalSales", "Place",
        F.lag("Date").over(w).alias("PreviousDate"),
        prev_sales.alias("PreviousSales"),
        prev_place.alias("PreviousPlace"),
        (F.col("TotalSales") - prev_sales).cast(MONEY_SUM).alias("SalesChange"),
        (prev_place - F.col("Place")).cast("int").alias("PlaceChange"),
    )
