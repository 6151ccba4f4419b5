"""Settle requests: the report of a day as of a request's cut-off time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incentives.functions.days import utc_day
from incentives.operators.bonus import bonus_report, settle
from incentives.policy import STANDARD, BonusPolicy
from incentives.schema import KEYS, MONEY_SUM


def totals_as_of_requests(calls: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request and employee: totals of the request's day up to its cut-off.

    Calls are first summed per (day, employee, cut-off interval), where the
    intervals are cut at the day's distinct request times.  A running sum over
    an employee's intervals holds from one to the next, so a cut-off meets one
    row for each employee of its day: the rows of its report.
    """
    cutoffs = requests.groupBy(F.col("settle_date").alias("Date")).agg(
        F.sort_array(F.collect_set("requested_at")).alias("_cuts")
    )
    day_calls = calls.withColumn("Date", utc_day(F.col("EventTime")))
    # Interval = number of the day's cut-offs strictly before the call.
    interval = F.size(F.filter("_cuts", lambda c: c < F.col("EventTime")))
    sliced = (
        day_calls.join(cutoffs, "Date")
        .withColumn("_interval", interval)
        .where(F.col("_interval") < F.size("_cuts"))
        .groupBy("Date", *KEYS, "_interval", F.size("_cuts").alias("_count"))
        .agg(F.sum("NumberOfCalls").alias("_calls"), F.sum("TotalSales").alias("_sales"))
    )
    # A request's own interval index is the position of its cut-off.
    req = (
        requests.select("request_id", F.col("settle_date").alias("Date"), "requested_at")
        .join(cutoffs, "Date")
        .select("request_id", "Date", (F.array_position("_cuts", F.col("requested_at")) - 1).cast("int").alias("_upto"))
    )
    employee = Window.partitionBy("Date", *KEYS).orderBy("_interval")
    upto = employee.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.coalesce(F.lead("_interval").over(employee), F.col("_count")) - 1
    running = sliced.select("Date", *KEYS, F.sum("_calls").over(upto).cast("bigint").alias("NumberOfCalls"),
                            F.sum("_sales").over(upto).cast(MONEY_SUM).alias("TotalSales"), "_interval", last.alias("_last"))
    held = running.withColumn("_upto", F.explode(F.sequence("_interval", "_last"))).drop("_interval", "_last")
    return held.join(req, ["Date", "_upto"]).select("request_id", "Date", *KEYS, "NumberOfCalls", "TotalSales")


def settle_on_request(calls: DataFrame, requests: DataFrame, policy: BonusPolicy = STANDARD) -> DataFrame:
    """The bonus report of each request's day from the calls up to its cut-off."""
    totals = totals_as_of_requests(calls, requests)
    settled = settle(totals, policy, by=("request_id", "Date"))
    return settled.select("request_id", *bonus_report(settled).columns)
