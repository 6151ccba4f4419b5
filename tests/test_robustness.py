"""Tables of several files, old records, extreme amounts, emptied days and missing policies; all rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from incentives.functions.money import amount_to_cents
from incentives.operators import cleansing, policies, summaries, totals
from incentives.operators.decode import decode_calls
from incentives.operators.requests import settle_on_request
from incentives.plans import live_jobs, report_jobs, topic_jobs
from incentives.schema import BONUS_POLICIES
from incentives.sources.reports import read_daily_report
from incentives.sources.topic import read_message_stream
from incentives.streaming import jobs
from tests.conftest import spark_rows, tables_dir
from tests.helpers import entries, messages, ts


def test_streams_read_tables_of_several_files(spark, tmp_path):
    source = tables_dir("sf0.001")
    for table in ("call_messages", "order_entries"):
        spark.read.parquet(f"{source}/{table}.parquet").repartition(4).write.parquet(str(tmp_path / f"{table}.parquet"))
    for stream in (live_jobs.quarantine_stream, live_jobs.live_top_five, live_jobs.order_intake_stream):
        rows = spark_rows(stream(spark, str(tmp_path)))
        assert rows and rows == spark_rows(stream(spark, source))


def test_a_restart_takes_old_records_and_drops_their_copies(spark, tmp_path):
    source, out = tmp_path / "topic", str(tmp_path / "archive")

    def run():
        jobs.wait(jobs.start_archive(read_message_stream(spark, str(source)), out, str(tmp_path / "checkpoint")))

    new = messages(spark, [("AA,Ann,Lee,1,5", "2024-02-01 10:00")])
    old = messages(spark, [("AA,Ann,Lee,1,7", "2024-01-01 10:00")], start=1)
    for n, batch in enumerate((new, old, old.unionByName(new))):
        batch.write.parquet(str(source / str(n)))
        run()
    assert sorted(r["offset"] for r in spark.read.parquet(out).collect()) == [0, 1]


AMOUNTS = {
    "1e2147483647": None, "1e-999999999": "0.00", "-1e-20000000": "0.00", "0e99999999999": "0.00", "0.000e5": "0.00",
    "1e99999999999999999999": None, "1e-99999999999999999999": "0.00", "1e15": "1000000000000000.00", "1e16": None,
    "1250E-2": "12.50", "0.005": "0.01", "0.0049": "0.00", "." + "0" * 300 + "1e301": "1.00", "1" + "0" * 300 + "e-300": "1.00",
    "+12.5d": "12.50", "5.": "5.00",
}


def test_any_exponent_is_settled(spark):
    df = spark.createDataFrame([(a,) for a in AMOUNTS], "a string").select("a", amount_to_cents(F.col("a")).alias("v"))
    assert {r.a: r.v for r in df.collect()} == {a: None if v is None else Decimal(v) for a, v in AMOUNTS.items()}
    forms = entries(spark, [{"OrderValue": "1e2147483647"}, {"OrderValue": "1e-999999999"}, {"OrderValue": "0e9999999999"}])
    got = [r.OrderValue for r in cleansing.clean_order_values(forms).orderBy("entry_id").collect()]
    assert got == [None, Decimal("0.00"), None]


def test_two_reports_into_one_folder_and_a_day_that_empties(spark, tmp_path):
    out, tables = str(tmp_path / "report"), tmp_path / "tables"
    first = messages(spark, [("AA,Ann,Lee,1,10", "2024-01-01 10:00"), ("BB,Ben,Ray,1,20", "2024-01-02 10:00")])
    first.write.parquet(str(tables / "call_messages.parquet"))
    assert report_jobs.daily_bonus_report(spark, str(tables), out).count() == 2
    settled = report_jobs.settle_now(spark, str(tables), out)
    assert [r.Id for r in settled.collect()] == ["BB"] and read_daily_report(spark, out).count() == 2
    report_jobs.restate(spark, first.where("offset = 1"), out, [dt.date(2024, 1, 1), dt.date(2024, 1, 2)])
    assert [r.Id for r in read_daily_report(spark, out).collect()] == ["BB"]


def test_policies_without_topic_and_topic_without_policies(spark):
    rules = spark.createDataFrame([("flat", None, Decimal("0.1"), Decimal(0), None)], BONUS_POLICIES)
    calls = totals.daily_totals(decode_calls(messages(spark, ["AA,Ann,Lee,1,10"])))
    assert policies.what_if(calls, rules.where("false")).count() == 0
    assert [r.Bonus for r in policies.what_if(calls, rules).collect()] == [Decimal("1.00")]
    none = summaries.policy_cost_summary(policies.what_if(calls.where("false"), rules), rules).collect()
    assert [tuple(r) for r in none] == [("flat", 0, 0, 0, 0)]


def test_requests_see_calls_up_to_their_cut_off(spark):
    calls = decode_calls(messages(spark, [("AA,Ann,Lee,1,10", "2024-01-01 10:00"), ("AA,Ann,Lee,1,20", "2024-01-01 12:00"),
                                          ("BB,Ben,Ray,1,5", "2024-01-01 13:00")]))
    day, other = dt.date(2024, 1, 1), dt.date(2024, 1, 5)
    asked = [(1, "2024-01-01 09:00", day), (2, "2024-01-01 12:00", day), (3, "2024-01-01 12:00", day),
             (4, "2024-01-01 12:30", day), (5, "2024-01-02 00:00", day), (6, "2024-01-06 00:00", other)]
    requests = spark.createDataFrame([(i, ts(t), d) for i, t, d in asked], "request_id long, requested_at timestamp, settle_date date")
    got = {(r.request_id, r.Id, r.TotalSales) for r in settle_on_request(calls, requests).collect()}
    both = {(i, "AA", Decimal(30)) for i in (2, 3, 4, 5)}
    assert got == both | {(5, "BB", Decimal(5))}


def test_the_service_reports_a_failed_quarantine(spark, tmp_path):
    messages(spark, ["AA,Ann,Lee,1,10", "junk"]).write.parquet(str(tmp_path / "topic" / "a"))
    blocked = tmp_path / "quarantine"
    blocked.write_text("a file where the folder should be")
    topic = lambda: read_message_stream(spark, str(tmp_path / "topic"))
    with pytest.raises(Exception):
        jobs.serve_close_days(topic(), topic(), str(tmp_path / "report"), str(blocked), str(tmp_path / "checkpoint"),
                              lambda: False, pause_seconds=0)


def test_copies_do_not_change_the_number_of_active_employees(spark, tmp_path):
    day = messages(spark, ["AA,Ann,Lee,1,10", "BB,Ben,Ray,1,5"])
    day.unionByName(day).write.parquet(str(tmp_path / "call_messages.parquet"))
    assert [r[1] for r in topic_jobs.approx_active_employees(spark, str(tmp_path)).collect()] == [2]
