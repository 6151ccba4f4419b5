"""Jobs that total, rank and pay: the daily bonus report and its relatives."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incentives.functions.days import day_start, utc_day
from incentives.operators import activity, bonus, corrections, legacy, policies, ranking, requests, summaries, totals
from incentives.operators.decode import QUARANTINE_COLUMNS, decode_calls, distinct_records, parse_messages
from incentives.plans import inputs
from incentives.schema import DAILY_TOTALS, KEYS, RECORD_KEY, REPORT
from incentives.sources.reports import (clear_days, merge_into, read_daily_report, read_partitioned_table,
                                        write_daily_report)
from incentives.sources.storage import fresh_dir, materialize

def employee_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls and sales per employee over the whole topic."""
    return totals.employee_totals(inputs.calls(spark, tables_dir))


def daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls and sales per employee and UTC day."""
    return inputs.daily(spark, tables_dir).select("Date", *KEYS, "NumberOfCalls", "TotalSales")


def leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time ranking with a unique position for every employee."""
    ranked = ranking.leaderboard(totals.employee_totals(inputs.calls(spark, tables_dir)))
    return ranked.select("Position", *KEYS, "NumberOfCalls", "TotalSales")


def rank_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every employee's place within each UTC day."""
    ranked = ranking.rank_employees(inputs.daily(spark, tables_dir))
    return ranked.select("Date", *KEYS, "NumberOfCalls", "TotalSales", "Place")


def employee_day_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day sales and place of every employee, to spot sudden drops."""
    return summaries.employee_day_trend(ranking.rank_employees(inputs.daily(spark, tables_dir)))


def base_bonus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee's daily commission: 10% of the day's sales in cents."""
    return bonus.base_bonus(inputs.daily(spark, tables_dir)).select(
        "Date", *KEYS, "NumberOfCalls", "TotalSales", "Commission"
    )


def prize_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prize of every place under every payout policy."""
    return bonus.prize_schedule(inputs.policies(spark, tables_dir))


def _settled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bonus.settle(inputs.daily(spark, tables_dir))


def prize_winners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who won which prize on each day."""
    return summaries.prize_winners(_settled(spark, tables_dir))


def stage_topic(spark: SparkSession, messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decode the topic once into a staged table of calls and rejects.

    One scan and one shuffle (removing copies) feed both the quarantine and
    the report; the staged table also cuts the lineage, so a lost executor
    never re-reads the raw topic for the later stages.
    """
    stage = fresh_dir(spark, "decoded-topic")
    parsed = parse_messages(messages)
    ok = F.col("reason").isNull()
    # Only rejects keep their text, so decoded calls shuffle as narrow rows.
    parsed = distinct_records(
        parsed.withColumn("text", F.when(~ok, F.col("text")))
        .withColumn("status", F.when(ok, "call").otherwise("reject"))
    )
    parsed.write.partitionBy("status").parquet(stage)
    staged = spark.read.schema(parsed.schema).parquet(stage)
    calls = staged.where(F.col("status") == "call").select(
        *RECORD_KEY, *KEYS, "NumberOfCalls", "TotalSales", F.col("timestamp").alias("EventTime")
    )
    rejects = staged.where(F.col("status") == "reject").select(
        *RECORD_KEY, F.col("text").alias("value"), "timestamp", "reason"
    )
    return calls, rejects


def daily_bonus_report(spark: SparkSession, tables_dir: str, report_dir: str | None = None) -> DataFrame:
    """Decode the topic, quarantine malformed records, total, rank and pay
    each UTC day, and write one CSV folder per day; returns the stored report.

    A rerun into the same ``report_dir`` replaces only the days it computes;
    without one, the report goes to a new folder."""
    calls, rejects = stage_topic(spark, inputs.topic(spark, tables_dir))
    rejects.select(*QUARANTINE_COLUMNS).write.parquet(fresh_dir(spark, "quarantine"))
    out = report_dir or fresh_dir(spark, "daily-report")
    write_daily_report(bonus.daily_report(totals.daily_totals(calls)), out)
    return read_daily_report(spark, out)


def report_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first twenty report rows, earliest day first, in place order."""
    return summaries.report_preview(bonus.bonus_report(_settled(spark, tables_dir)))


def daily_payout_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: employees paid, calls, sales, commission, prizes and total bonus."""
    return summaries.daily_payout_summary(_settled(spark, tables_dir))


def unpaid_prize_pool(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the part of the prize pool left unpaid because fewer employees sold."""
    return summaries.unpaid_prize_pool(inputs.daily(spark, tables_dir))


def tie_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prize boundaries where equal sales were decided by calls or by the key."""
    return summaries.tie_audit(inputs.daily(spark, tables_dir))


def employee_prize_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per employee, prize days, first places, best place and prize money."""
    return summaries.employee_prize_history(_settled(spark, tables_dir))


def monthly_bonus_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per employee and calendar month, the payroll statement."""
    return summaries.monthly_bonus_statement(_settled(spark, tables_dir))


def month_to_date_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee's running sales within the calendar month, day by day."""
    return summaries.month_to_date_sales(inputs.daily(spark, tables_dir))


def bonus_report_local_days(spark: SparkSession, tables_dir: str, tz: str = "Europe/Berlin") -> DataFrame:
    """The daily report with days cut at local midnight in ``tz``."""
    daily = totals.daily_totals(inputs.calls(spark, tables_dir), tz=tz)
    return bonus.daily_report(daily)


def latest_call_day(spark: SparkSession, messages: DataFrame):
    """The UTC day of the greatest event time among decodable records.

    The newest record time comes from a scan of the timestamp column alone;
    only that day's records (a timestamp filter that reaches the Parquet
    scan) are then decoded to confirm it.  Only if that whole day is
    malformed does the search fall back to decoding everything.
    """
    newest = messages.agg(utc_day(F.max("timestamp"))).first()[0]
    if newest is None:
        return None
    recent = messages.where(F.col("timestamp") >= day_start(F.lit(newest)))
    day = decode_calls(recent, dedupe=False).agg(utc_day(F.max("EventTime"))).first()[0]
    if day is None:
        day = decode_calls(messages, dedupe=False).agg(utc_day(F.max("EventTime"))).first()[0]
    return day


def settle_now(spark: SparkSession, tables_dir: str, report_dir: str | None = None) -> DataFrame:
    """The report of the latest UTC day from everything received so far,
    written to that day's CSV folder only, in ``report_dir`` or a new folder.

    The day's bounds filter the raw topic by timestamp, which reaches the
    Parquet scan and skips the other days' row groups.
    """
    day = latest_call_day(spark, inputs.topic(spark, tables_dir))
    if day is None:
        return spark.createDataFrame([], REPORT).select(*KEYS, "NumberOfCalls", "TotalSales", "Bonus", "Date")
    start, end = day_start(F.lit(day)), day_start(F.date_add(F.lit(day), 1))
    messages = inputs.topic(spark, tables_dir).where((F.col("timestamp") >= start) & (F.col("timestamp") < end))
    report = bonus.daily_report(totals.daily_totals(decode_calls(messages)))
    out = report_dir or fresh_dir(spark, "settle-now")
    write_daily_report(report, out)
    return read_daily_report(spark, out).where(F.col("Date") == F.lit(day)).select(*KEYS, "NumberOfCalls", "TotalSales", "Bonus", "Date")


def on_days(messages: DataFrame, days: Sequence[date]) -> DataFrame:
    """Records whose timestamp falls on one of the UTC ``days``.  The bounds
    are literals, so they reach the Parquet scan and skip other row groups."""
    ts = F.col("timestamp")
    cond = F.lit(False)
    for d in days:
        start = F.lit(d).cast("date")
        cond = cond | ((ts >= day_start(start)) & (ts < day_start(F.date_add(start, 1))))
    return messages.where(cond)


def settle_on_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's report as of its cut-off.  The topic is read from the
    first requested day to the last; the join with the requests selects the rest."""
    reqs = inputs.requests(spark, tables_dir)
    first, last = reqs.agg(F.min("settle_date"), F.max("settle_date")).first()
    start, end = day_start(F.lit(first).cast("date")), day_start(F.date_add(F.lit(last).cast("date"), 1))
    messages = inputs.topic(spark, tables_dir).where((F.col("timestamp") >= start) & (F.col("timestamp") < end))
    return requests.settle_on_request(decode_calls(messages), reqs)


def policy_what_if(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily report recomputed under every payout policy in the policy table."""
    return policies.what_if(inputs.daily(spark, tables_dir), inputs.policies(spark, tables_dir)).select(
        "policy_id", "Date", *KEYS, "NumberOfCalls", "TotalSales", "Bonus"
    )


def policy_cost_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total commission, prizes and bonus per payout policy over the whole period."""
    rules = inputs.policies(spark, tables_dir)
    return summaries.policy_cost_summary(policies.what_if(inputs.daily(spark, tables_dir), rules), rules)


def daily_totals_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the daily totals into an empty keyed table, merge them again,
    and read the table back; the second merge changes nothing."""
    table = fresh_dir(spark, "daily-totals-table")
    updates = daily_totals(spark, tables_dir)
    keys = ("Date", *KEYS)
    merge_into(spark, updates, table, DAILY_TOTALS, keys)
    merge_into(spark, updates, table, DAILY_TOTALS, keys)
    return read_partitioned_table(spark, table, DAILY_TOTALS)


def restate(spark: SparkSession, messages: DataFrame, report_dir: str, days: Sequence[date]) -> None:
    """Recompute the report of ``days`` from the whole topic and replace only
    those days' folders.  A day left without records is cleared.  The day
    bounds filter the topic at the scan."""
    daily = materialize(totals.daily_totals(decode_calls(on_days(messages, days))))
    write_daily_report(bonus.daily_report(daily, reuse=False), report_dir)
    filled = {r[0] for r in daily.select("Date").distinct().collect()}
    clear_days(spark, report_dir, [d for d in days if d not in filled])


def restate_days(spark: SparkSession, tables_dir: str,
                 days: Sequence[date] = (date(2026, 3, 10), date(2026, 3, 29))) -> DataFrame:
    """Store the whole report, then restate the given days in place."""
    out = fresh_dir(spark, "restated-report")
    write_daily_report(bonus.daily_report(inputs.daily(spark, tables_dir)), out)
    restate(spark, inputs.topic(spark, tables_dir), out, days)
    return read_daily_report(spark, out)


def late_pay_adjustments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Back pay: how daily bonuses change once records that came after their day had closed are counted."""
    return corrections.late_pay_adjustments(inputs.marked_calls(spark, tables_dir))


def split_identity_payouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How daily bonuses change if each employee's spellings are paid as one person."""
    return corrections.split_identity_payouts(inputs.daily(spark, tables_dir))


def legacy_double_parity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bonuses that differ from what floating-point arithmetic would have paid."""
    return legacy.legacy_double_parity(inputs.topic(spark, tables_dir))


def refund_clawback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bonuses that change when refunds count against the day of the sale they cancel."""
    return corrections.refund_clawback(inputs.calls(spark, tables_dir))


def work_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each person worked, with calls and sales per stretch of work."""
    return activity.work_sessions(inputs.calls(spark, tables_dir))


def sudden_sales_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from which a person's sales rose or fell for at least a week."""
    return activity.sudden_sales_changes(materialize(inputs.calls(spark, tables_dir)))


def call_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's expected calls on the days of the last week, learned from the weeks before."""
    return activity.call_volume_forecast(materialize(inputs.calls(spark, tables_dir)))
