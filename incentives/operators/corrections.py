"""Payroll corrections: what should have been paid next to what was."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incentives.functions.days import utc_day
from incentives.functions.text import person_id
from incentives.operators.bonus import settle
from incentives.policy import STANDARD, BonusPolicy
from incentives.schema import KEYS, MONEY_SUM, RECORD_KEY
from incentives.sources.storage import materialize


def late_pay_adjustments(calls: DataFrame, policy: BonusPolicy = STANDARD) -> DataFrame:
    """What each employee is still owed for a day, or was overpaid, because of
    late records: the bonus over all records minus the bonus over those in time.

    ``calls`` come from :func:`incentives.operators.audits.mark_late`.  Both
    bonuses rank the day anew, so a prize that changes hands gives two rows.
    One aggregate of the calls makes both sets of totals.
    """
    in_time = F.when(~F.col("late"), F.struct("NumberOfCalls", "TotalSales"))
    both = materialize(calls.withColumn("_in_time", in_time).groupBy("Date", *KEYS).agg(
        F.sum("NumberOfCalls").alias("NumberOfCalls"), F.sum("TotalSales").cast(MONEY_SUM).alias("TotalSales"),
        F.sum("_in_time.NumberOfCalls").alias("_calls"), F.sum("_in_time.TotalSales").cast(MONEY_SUM).alias("_sales")))
    due = settle(both.drop("_calls", "_sales"), policy, reuse=False)
    paid = settle(both.where(F.col("_calls").isNotNull())
                  .select("Date", *KEYS, F.col("_calls").alias("NumberOfCalls"), F.col("_sales").alias("TotalSales")),
                  policy, reuse=False)
    joined = due.select("Date", *KEYS, F.col("Bonus").alias("DueBonus")).join(
        paid.select("Date", *KEYS, F.col("Bonus").alias("PaidBonus")), ["Date", *KEYS], "left")
    paid_bonus = F.coalesce("PaidBonus", F.lit(0)).cast(MONEY_SUM)
    return (joined.select("Date", *KEYS, paid_bonus.alias("PaidBonus"), "DueBonus")
            .withColumn("Adjustment", (F.col("DueBonus") - F.col("PaidBonus")).cast(MONEY_SUM))
            .where(F.col("Adjustment") != 0))


def split_identity_payouts(daily: DataFrame, policy: BonusPolicy = STANDARD) -> DataFrame:
    """People whose daily bonus changes when all spellings of their ID and
    names are paid as one: the sum that was paid and the bonus of the merged totals.

    ``daily`` are totals per day and employee key.  A person is the cleaned ID,
    or the exact one where it cannot be cleaned; names do not matter.
    """
    people = settle(daily, policy).withColumn("PersonId", person_id()).groupBy("Date", "PersonId").agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("Bonus").cast(MONEY_SUM).alias("PaidBonus"),
        F.sum("NumberOfCalls").alias("NumberOfCalls"), F.sum("TotalSales").cast(MONEY_SUM).alias("TotalSales"))
    return (settle(people, policy, keys=("PersonId",)).where(F.col("Bonus") != F.col("PaidBonus"))
            .select("Date", "PersonId", "spellings", "PaidBonus", F.col("Bonus").alias("MergedBonus")))


def cancelled_sales(calls: DataFrame) -> DataFrame:
    """Refunds that cancel a sale of an earlier day, with that day as ``sale_date``.

    A refund cancels the latest earlier sale of the same employee key and
    opposite amount that is still open, like a closing bracket.  Within a day,
    matched pairs drop out and leave open refunds, then open sales.  Only
    those refunds, and one count of open sales for each day, are matched
    across days, so no task holds all orders of one employee.
    """
    group = [*KEYS, "_amount"]
    rows = (calls.where("TotalSales != 0").select(*RECORD_KEY, *KEYS, "EventTime", "NumberOfCalls", "TotalSales")
            .withColumns({"Date": utc_day(F.col("EventTime")), "_amount": F.abs("TotalSales"), "_step": F.signum("TotalSales").cast("long")}))
    rows = rows.join(rows.where("_step < 0").select(*group).distinct(), group, "left_semi")
    inside = Window.partitionBy(*group, "Date").orderBy("EventTime", *RECORD_KEY)
    # The lowest height so far falls only at refunds that find no open sale.
    height = lambda order: F.sum("_step").over(order)
    lowest = lambda order: F.least(F.lit(0), F.min("_height").over(order))
    rows = rows.withColumn("_height", height(inside)).withColumn("_lowest", lowest(inside))
    open_refunds = (rows.withColumn("_open", F.col("_lowest") < F.coalesce(F.lag("_lowest").over(inside), F.lit(0)))
                    .where("_open").select(*group, "Date", "NumberOfCalls", "TotalSales", (-F.col("_lowest")).alias("_nth"), "_step"))
    open_sales = (rows.groupBy(*group, "Date").agg((F.sum("_step") - F.least(F.lit(0), F.min("_height"))).alias("_step"))
                  .where("_step > 0"))
    # In a day, refunds without a sale come before the sales that stay open.
    across = Window.partitionBy(*group).orderBy("Date", F.col("_nth").asc_nulls_last())
    both = (open_refunds.unionByName(open_sales, allowMissingColumns=True)
            .withColumn("_height", height(across)).withColumn("_lowest", lowest(across)))
    top = F.col("_height") - F.col("_lowest")
    sales = F.when(F.col("_step") > 0, F.struct("Date", (top - F.col("_step")).alias("below"), top.alias("top")))
    place = top + 1
    cover = F.filter(F.collect_list(sales).over(across), lambda s: (s["below"] < place) & (place <= s["top"]))
    return (both.withColumn("sale_date", F.try_element_at(cover, F.lit(-1))["Date"])
            .withColumn("_found", F.col("_lowest") == F.coalesce(F.lag("_lowest").over(across), F.lit(0)))
            .where("_step < 0 and _found").select("Date", "sale_date", *KEYS, "NumberOfCalls", "TotalSales"))


def refund_clawback(calls: DataFrame, policy: BonusPolicy = STANDARD) -> DataFrame:
    """Daily bonuses that change when each refund counts on the day of the sale that it cancels."""
    calls = materialize(calls)
    moved = cancelled_sales(calls)
    change = lambda date, sign: moved.select(F.col(date).alias("Date"), *KEYS, (sign * F.col("NumberOfCalls")).alias("_calls"),
                                             (sign * F.col("TotalSales")).alias("_sales"), F.lit(sign).alias("_records"))
    own = calls.select(utc_day(F.col("EventTime")).alias("Date"), *KEYS, "NumberOfCalls", "TotalSales", F.lit(1).alias("_records"))
    rows = own.unionByName(change("Date", -1).unionByName(change("sale_date", 1)), allowMissingColumns=True)
    both = materialize(rows.groupBy("Date", *KEYS).agg(
        F.sum("NumberOfCalls").alias("NumberOfCalls"), F.sum("TotalSales").cast(MONEY_SUM).alias("TotalSales"),
        F.coalesce(F.sum("_calls"), F.lit(0)).alias("_calls"), F.coalesce(F.sum("_sales"), F.lit(0)).cast(MONEY_SUM).alias("_sales"),
        F.sum("_records").alias("_records")))
    # A day on which only moved refunds were recorded has no bonus any more.
    corrected = both.where("_records > 0").select(
        "Date", *KEYS, (F.col("NumberOfCalls") + F.col("_calls")).alias("NumberOfCalls"),
        (F.col("TotalSales") + F.col("_sales")).cast(MONEY_SUM).alias("TotalSales"))
    bonus = lambda totals, name: settle(totals, policy, reuse=False).select("Date", *KEYS, F.col("Bonus").alias(name))
    amount = lambda c: F.coalesce(c, F.lit(0)).cast(MONEY_SUM)
    return (bonus(both.drop("_calls", "_sales", "_records"), "PaidBonus")
            .join(bonus(corrected, "CorrectedBonus"), ["Date", *KEYS], "left")
            .select("Date", *KEYS, amount("PaidBonus").alias("PaidBonus"), amount("CorrectedBonus").alias("CorrectedBonus"))
            .withColumn("Adjustment", (F.col("CorrectedBonus") - F.col("PaidBonus")).cast(MONEY_SUM))
            .where(F.col("Adjustment") != 0))
