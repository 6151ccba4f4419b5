"""Sessions, changes, forecasts, cancelled sales, slips in IDs and shared clients, on made-up cases."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from incentives.operators import activity, corrections, intake_audits
from incentives.plans import inputs
from incentives.schema import CALLS
from tests.conftest import tables_dir
from tests.helpers import entries, ts


def calls(spark, rows):
    """Call records from (Id, event time, count, amount)."""
    return spark.createDataFrame([("t", 0, i, who, "Ann", "Lee", n, Decimal(str(amount)), ts(at) if isinstance(at, str) else at)
                                  for i, (who, at, n, amount) in enumerate(rows)], CALLS)


def test_sessions_cross_midnight_and_end_after_a_pause(spark):
    got = activity.work_sessions(calls(spark, [
        ("ab", "2024-01-01 23:10", 1, 5), ("A-B", "2024-01-02 00:10", 0, 0), ("AB", "2024-01-02 01:10", 2, -1),
        ("AB", "2024-01-02 02:10:01", 1, 7), ("7", "2024-01-02 02:10", 1, 1), ("7", "2024-01-02 02:10", 1, 1)]))
    assert sorted((r[0], str(r[1]), str(r[2]), r[3], str(r[4])) for r in got.collect()) == [
        ("7", "2024-01-02 02:10:00", "2024-01-02 02:10:00", 2, "2.00"),
        ("AB", "2024-01-01 23:10:00", "2024-01-02 01:10:00", 3, "4.00"),
        ("AB", "2024-01-02 02:10:01", "2024-01-02 02:10:01", 1, "7.00")]


def test_a_weekly_pattern_hides_no_change_and_makes_none(spark):
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    level = [100] * 17 + [160] * 18
    rows = [("AB", day(n), 1, level[n] + (n % 7) * 40 + n % 2) for n in range(35)] + [("CD", day(n), 1, (n % 7) * 90) for n in range(35)]
    got = activity.sudden_sales_changes(calls(spark, rows)).collect()
    assert [(r.PersonId, r.Date) for r in got] == [("AB", day(17).date())]
    assert got[0].After - got[0].Before == sum(r[3] for r in rows[17:24]) - sum(r[3] for r in rows[10:17])


def test_refunds_cancel_the_latest_open_sale(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["AB", "CD"]), ts("2024-01-01 00:00") + dt.timedelta(hours=rng.randrange(400)), rng.randrange(3),
             rng.choice([5, 5, 5, -5, -5, 7, -7, 0])) for _ in range(600)]
    open_sales, want = defaultdict(list), []
    for i in sorted(range(len(rows)), key=lambda i: (rows[i][1], i)):
        who, at, n, amount = rows[i]
        if amount > 0:
            open_sales[who, amount].append(at.date())
        elif amount < 0 and open_sales[who, -amount] and (sold := open_sales[who, -amount].pop()) != at.date():
            want.append((at.date(), sold, who, n, amount))
    got = corrections.cancelled_sales(calls(spark, rows)).select("Date", "sale_date", "Id", "NumberOfCalls", "TotalSales").collect()
    assert want and sorted(tuple(r) for r in got) == sorted(want)


def test_forecasts_beat_last_week_and_learn_nothing_from_the_week_itself(spark):
    known = inputs.calls(spark, tables_dir("sf0.01")).persist()
    rows = activity.call_volume_forecast(known).collect()
    last = max(r.Date for r in rows)
    counts = {(r[0], r[1]): r[2] for r in activity.person_days(known).select("PersonId", "Date", "NumberOfCalls").collect()}
    assert {r.Date for r in rows} == {last - dt.timedelta(days=n) for n in range(7)}
    assert all(r.ActualCalls == counts[r.PersonId, r.Date] for r in rows)
    naive = sum(abs(counts[r.PersonId, r.Date - dt.timedelta(days=7)] - r.ActualCalls) for r in rows)
    assert sum(abs(r.ForecastCalls - r.ActualCalls) for r in rows) < 0.9 * naive
    start = F.lit(last - dt.timedelta(days=6)).cast("timestamp")
    changed = known.withColumn("NumberOfCalls", F.when(F.col("EventTime") >= start, 50).otherwise(F.col("NumberOfCalls")))
    again = {(r.Date, r.PersonId): r.ForecastCalls for r in activity.call_volume_forecast(changed).collect()}
    assert again == {(r.Date, r.PersonId): r.ForecastCalls for r in rows}
    known.unpersist()


def test_a_first_day_has_nothing_to_forecast(spark):
    assert activity.call_volume_forecast(calls(spark, [("AB", "2024-01-01 10:00", 1, 1)])).collect() == []
    assert activity.sudden_sales_changes(calls(spark, [("AB", "2024-01-01 10:00", 1, 1)])).collect() == []


def test_slips_are_one_character_away(spark):
    slips = ["anne", "ANNE ", "ANEN", "NANE", "ANXE", "ANN", "NNE", "ANNEÉ", "A NNE", "ÀNNE", "AANNE"]
    others = ["AENN", "NNEA", "ANEX", "AN", "XANNEX", "", None, "...", "é" * 5_000]
    got = intake_audits.mistyped_employee_ids(entries(spark, [{"Id": "Anne"}] * 30 + [{"Id": i} for i in slips + others])).collect()
    assert {(r.TypedId, r.SuggestedId, r.forms, r.suggested_forms) for r in got} == {(i, "ANNE", 1, 32) for i in slips[2:]}


def test_overlap_weighs_common_clients_less_and_splits_them(spark):
    forms = [{"Id": i, "ClientEmail": f"{c}@x.com"} for i, own in {"AA": "abc", "bb": "ABz", "CC": "cz", "DD": "q", "EE": "zq"}.items() for c in own]
    forms += [forms[0], {"Id": "AA", "ClientEmail": "no address"}, {"Id": "1", "ClientEmail": "a@x.com"}]
    tables = [intake_audits.shared_clients(entries(spark, forms), part).collect() for part in (1_000, 1)]
    assert sorted(tables[0]) == sorted(tables[1])
    got = {(r.IdA, r.IdB): (r.SharedClients, round(r.Overlap, 9)) for r in tables[0]}
    third, half = 1 / 3, 1 / 2
    assert got == {("AA", "BB"): (2, round(1 / (1 + third), 9)), ("AA", "CC"): (1, round(half / (half + third), 9)),
                   ("BB", "CC"): (1, round(third / (half + third), 9)), ("BB", "EE"): (1, round(third / (half + third), 9)),
                   ("CC", "EE"): (1, round(third / (half + third), 9)), ("DD", "EE"): (1, 1.0)}
