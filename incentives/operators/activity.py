"""When people work, how their sales change, and how many calls to expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incentives.functions.days import utc_day
from incentives.functions.text import person_id
from incentives.schema import MONEY_SUM
from incentives.sources.storage import materialize

WEEK = 7


def work_sessions(calls: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Stretches of work: a record more than ``gap_minutes`` after the person's last one starts a new session.

    Records in one clock interval of that length always belong together, so
    they are summed first.  A person then has one row for each such interval,
    however many records they have.
    """
    gap = gap_minutes * 60_000_000
    at = F.unix_micros("EventTime")
    worked = calls.groupBy(person_id().alias("PersonId"), F.floor(at / gap).alias("_interval")).agg(
        F.min("EventTime").alias("SessionStart"), F.max("EventTime").alias("SessionEnd"),
        F.sum("NumberOfCalls").alias("NumberOfCalls"), F.sum("TotalSales").cast(MONEY_SUM).alias("TotalSales"))
    order = Window.partitionBy("PersonId").orderBy("_interval")
    pause = F.unix_micros("SessionStart") - F.unix_micros(F.lag("SessionEnd").over(order))
    return (worked.withColumn("_starts", (pause > gap).cast("int"))
            .withColumn("_session", F.coalesce(F.sum("_starts").over(order), F.lit(0)))
            .groupBy("PersonId", "_session").agg(
                F.min("SessionStart").alias("SessionStart"), F.max("SessionEnd").alias("SessionEnd"),
                F.sum("NumberOfCalls").alias("NumberOfCalls"), F.sum("TotalSales").cast(MONEY_SUM).alias("TotalSales"))
            .drop("_session"))


def person_days(calls: DataFrame) -> DataFrame:
    """Calls and sales per person for every UTC day from the first record of all to the last, zero without records."""
    daily = calls.groupBy(person_id().alias("PersonId"), utc_day(F.col("EventTime")).alias("Date")).agg(
        F.sum("NumberOfCalls").alias("NumberOfCalls"), F.sum("TotalSales").cast(MONEY_SUM).alias("TotalSales"))
    first, last = calls.agg(utc_day(F.min("EventTime")), utc_day(F.max("EventTime"))).first()
    if first is None:
        return daily
    # A person's days are few, so they fit in a map beside the calendar.
    days = F.map_from_entries(F.collect_list(F.struct("Date", F.struct("NumberOfCalls", "TotalSales"))))
    calendar = F.explode(F.sequence(F.lit(first), F.lit(last)))
    found = F.try_element_at("_days", F.col("Date"))
    return (daily.groupBy("PersonId").agg(days.alias("_days")).select("PersonId", "_days", calendar.alias("Date"))
            .select("PersonId", "Date", F.coalesce(found["NumberOfCalls"], F.lit(0)).alias("NumberOfCalls"),
                    F.coalesce(found["TotalSales"], F.lit(0)).cast(MONEY_SUM).alias("TotalSales")))


def sudden_sales_changes(calls: DataFrame) -> DataFrame:
    """Days from which a person's sales are clearly above or below the week before, for a week at least.

    A day is compared with the same weekday a week earlier, so a weekly
    pattern cancels out.  The change of the week's sum counts if it is at
    least 4 standard deviations, as the seven differences spread, and the
    largest within six days.  The test is made in whole cents:
    with the sum S and the sum of squares Q of seven differences,
    ``|S| >= 4 * sqrt(7) * s`` is ``11 * S * S >= 56 * Q``.
    """
    order = Window.partitionBy("PersonId").orderBy("Date")
    week, before = order.rowsBetween(0, WEEK - 1), order.rowsBetween(-WEEK, -1)
    cents = (F.col("TotalSales") * 100).cast("decimal(18,0)")
    rows = (person_days(calls).withColumn("_cents", cents)
            .withColumn("_step", (F.col("_cents") - F.lag("_cents", WEEK).over(order)).cast("decimal(18,0)")))
    # Only days with a whole week on both sides have seven differences.
    whole = F.count("_step").over(week) == WEEK
    rows = rows.select(
        "PersonId", "Date", F.sum("TotalSales").over(before).cast(MONEY_SUM).alias("Before"),
        F.sum("TotalSales").over(week).cast(MONEY_SUM).alias("After"),
        F.when(whole, F.sum("_step").over(week)).cast("decimal(18,0)").alias("_change"),
        F.sum((F.col("_step") * F.col("_step")).cast("decimal(36,0)")).over(week).alias("_squares"))
    size = F.abs("_change")
    earlier, later = F.max(size).over(order.rowsBetween(1 - WEEK, -1)), F.max(size).over(order.rowsBetween(1, WEEK - 1))
    return (rows.withColumns({"_earlier": earlier, "_later": later})
            .where((size > 0) & (11 * F.col("_change") * F.col("_change") >= 56 * F.col("_squares"))
                   & (F.coalesce("_earlier", F.lit(-1)) < size) & (F.coalesce("_later", F.lit(-1)) <= size))
            .select("PersonId", "Date", "Before", "After"))


def call_volume_forecast(calls: DataFrame, weeks: int = 4) -> DataFrame:
    """Expected calls per person for each day of the last week, next to the actual ones.

    A person's average of the last ``weeks`` weeks before is spread over the
    weekdays as everybody's calls were then, since one person has too few
    calls for a pattern of their own.  Nothing of the week itself is learned.
    """
    last = calls.agg(utc_day(F.max("EventTime"))).first()[0]
    if last is None:
        return calls.select(F.current_date().alias("Date"), person_id().alias("PersonId"), F.lit(0.0).alias("ForecastCalls"),
                            F.lit(0).cast("long").alias("ActualCalls"))
    start = F.date_sub(F.lit(last), WEEK - 1)
    daily = materialize(calls.groupBy(person_id().alias("PersonId"), utc_day(F.col("EventTime")).alias("Date"))
                        .agg(F.sum("NumberOfCalls").alias("calls")))
    before = daily.where(F.col("Date") < start)
    since = F.greatest(F.lit(before.agg(F.min("Date")).first()[0]).cast("date"), F.date_sub(start, WEEK * weeks))
    recent = F.when(F.col("Date") >= since, F.col("calls")).otherwise(0)
    people = before.groupBy("PersonId").agg((F.sum(recent) / F.datediff(start, since)).alias("average"))
    # How a weekday's calls compare with an average day's: seven rows at most.
    history = F.explode(F.sequence(since, F.date_sub(start, 1)))
    days = (daily.sparkSession.range(1).select(history.alias("Date"))
            .join(before.groupBy("Date").agg(F.sum("calls").alias("calls")), "Date", "left").fillna(0, ["calls"]))
    average = days.agg(F.avg("calls")).first()[0]
    share = days.groupBy(F.weekday("Date").alias("weekday")).agg((F.avg("calls") / F.lit(average or None)).alias("share"))
    return (people.withColumn("Date", F.explode(F.sequence(start, F.lit(last)))).withColumn("weekday", F.weekday("Date"))
            .join(F.broadcast(share), "weekday", "left").join(daily, ["PersonId", "Date"], "left")
            .select("Date", "PersonId", (F.col("average") * F.coalesce("share", F.lit(1.0))).cast("double").alias("ForecastCalls"),
                    F.coalesce("calls", F.lit(0)).alias("ActualCalls")))
