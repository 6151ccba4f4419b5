"""Report folders, restated days and the keyed daily-totals table."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from incentives.operators import bonus, decode, totals
from incentives.plans.report_jobs import DAILY_TOTALS, restate
from incentives.sources.reports import merge_into, read_daily_report, read_partitioned_table, write_daily_report
from tests.helpers import messages

# Made-up keys that a CSV writer could mangle: spaces, empty text, quotes, long text.
ODD = [
    (" ab,Ada,Stone,1,1", "2024-01-01 10:00"),
    (",,,1,2", "2024-01-01 11:00"),
    ('A"B,Ada,"Q,1,3', "2024-01-02 10:00"),
    ("CD,Åsa, Lind ,1,4", "2024-01-02 11:00"),
    ("EF," + "x" * 400 + ",Long,2,5.55", "2024-01-03 10:00"),
]


def _report(spark, values):
    return bonus.daily_report(totals.daily_totals(decode.decode_calls(messages(spark, values))))


def test_report_round_trip_keeps_text(spark, tmp_path):
    report = _report(spark, ODD)
    out = str(tmp_path / "report")
    write_daily_report(report, out)
    days = sorted(d for d in os.listdir(out) if d.startswith("report_date="))
    assert days == ["report_date=2024-01-01", "report_date=2024-01-02", "report_date=2024-01-03"]
    assert sorted(read_daily_report(spark, out).collect()) == sorted(report.collect())


def test_restate_replaces_only_its_days(spark, tmp_path):
    out = str(tmp_path / "report")
    write_daily_report(_report(spark, ODD), out)
    untouched = {d: sorted(os.listdir(os.path.join(out, d))) for d in os.listdir(out)
                 if d.startswith("report_date=") and d != "report_date=2024-01-02"}
    corrected = messages(spark, ODD + [("CD,Åsa, Lind ,1,10", "2024-01-02 12:00")], start=100)
    restate(spark, corrected, out, [dt.date(2024, 1, 2)])
    after = {d: sorted(os.listdir(os.path.join(out, d))) for d in untouched}
    assert after == untouched
    day2 = {r["Id"]: r["TotalSales"] for r in read_daily_report(spark, out).collect() if str(r["Date"]) == "2024-01-02"}
    assert day2 == {'A"B': Decimal("3.00"), "CD": Decimal("14.00")}


def test_merge_updates_inserts_and_is_idempotent(spark, tmp_path):
    table = str(tmp_path / "table")
    keys = ("Date", "Id", "Name", "Surname")
    first = totals.daily_totals(decode.decode_calls(messages(spark, ODD)))
    merge_into(spark, first, table, DAILY_TOTALS, keys)
    merge_into(spark, first, table, DAILY_TOTALS, keys)
    got = sorted(tuple(r) for r in read_partitioned_table(spark, table, DAILY_TOTALS).collect())
    assert got == sorted(tuple(r) for r in first.select(*DAILY_TOTALS.fieldNames()).collect())
    update = totals.daily_totals(decode.decode_calls(messages(
        spark, [("CD,Åsa, Lind ,3,40", "2024-01-02 11:00"), ("ZZ,Zed,Zo,1,1", "2024-01-02 11:00")])))
    merge_into(spark, update, table, DAILY_TOTALS, keys)
    rows = {(str(r["Date"]), r["Id"]): (r["NumberOfCalls"], r["TotalSales"])
            for r in read_partitioned_table(spark, table, DAILY_TOTALS).collect()}
    assert rows[("2024-01-02", "CD")] == (3, Decimal("40.00"))
    assert rows[("2024-01-02", "ZZ")] == (1, Decimal("1.00"))
    assert rows[("2024-01-02", 'A"B')] == (1, Decimal("3.00"))
    assert rows[("2024-01-01", " ab")] == (1, Decimal("1.00"))
    assert len(rows) == 6
