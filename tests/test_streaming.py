"""Streams: day closing with late rows and restarts, and stream = batch."""

from __future__ import annotations

import os
from decimal import Decimal

from pyspark.sql import functions as F

from incentives.operators import decode, ranking, totals
from incentives.sources.reports import read_daily_report
from incentives.sources.topic import read_message_stream, read_messages
from incentives.streaming import jobs
from tests.conftest import tables_dir
from tests.helpers import messages

NAMES = {"AA": "AA,Ada,Stone", "BB": "BB,Ben,Rivers"}

# Made-up replay steps: (Id, amount, event time in 2024), added one step at a time.
STEPS = [
    [("AA", "10", "2024-01-01 09:00"), ("BB", "20", "2024-01-01 23:59:59")],
    [("AA", "5", "2024-01-02 00:00:00")],
    [("AA", "15", "2024-01-01 12:00"), ("BB", "1", "2024-01-02 00:20")],
    [("BB", "99", "2024-01-01 13:00")],
    [("AA", "1", "2024-01-03 01:00")],
]
EMITTED = [
    set(),
    set(),
    {("2024-01-01", "AA", 2, "25.00", "552.50"), ("2024-01-01", "BB", 1, "20.00", "252.00")},
    set(),
    {("2024-01-02", "AA", 1, "5.00", "550.50"), ("2024-01-02", "BB", 1, "1.00", "250.10")},
]


def _report(spark, path):
    if not os.path.exists(path):
        return set()
    return {(str(r["Date"]), r["Id"], r["NumberOfCalls"], str(r["TotalSales"]), str(r["Bonus"]))
            for r in read_daily_report(spark, path).collect()}


def test_close_days_replay_with_restarts(spark, tmp_path):
    source, out, cp = tmp_path / "topic", str(tmp_path / "reports"), str(tmp_path / "cp")
    seen, offset = set(), 0
    for step, (rows, emitted) in enumerate(zip(STEPS, EMITTED)):
        values = [(f"{NAMES[i]},1,{amount}", at) for i, amount, at in rows]
        messages(spark, values, start=offset).coalesce(1).write.parquet(str(source / f"step={step}"))
        offset += len(rows)
        stream = read_message_stream(spark, str(source))
        jobs.wait(jobs.start_close_days(stream, out, cp))
        now = _report(spark, out)
        assert now - seen == emitted, f"step {step + 1}"
        seen = now


def _halves(spark, tmp_path):
    """The small topic export cut in two by time, for replaying in two runs."""
    df = read_messages(spark, os.path.join(tables_dir("sf0.001"), "call_messages.parquet"))
    cut = F.lit("2026-03-18 00:00:00").cast("timestamp")
    return df, [df.where(F.col("timestamp") < cut), df.where(F.col("timestamp") >= cut)], tmp_path / "topic"


def test_live_leaderboard_equals_batch_across_restarts(spark, tmp_path):
    df, halves, folder = _halves(spark, tmp_path)
    snap, cp = str(tmp_path / "snap"), str(tmp_path / "cp")
    for run, half in enumerate(halves):
        half.repartition(2).write.parquet(str(folder / f"run={run}"))
        stream = read_message_stream(spark, str(folder), max_files_per_trigger=1)
        jobs.wait(jobs.start_live_leaderboard(stream, snap, cp, view="results"))
    got = sorted(tuple(r) for r in jobs.leaderboard_snapshot(spark, snap).collect())
    assert sorted(tuple(r) for r in spark.table("global_temp.results").collect()) == got
    want = ranking.positions(totals.employee_totals(decode.decode_calls(df)), name="Position")
    want = sorted(tuple(r) for r in want.select("Position", "Id", "Name", "Surname", "NumberOfCalls",
                                                 "TotalSales").collect())
    assert got == want


def test_decode_stream_writes_each_record_once(spark, tmp_path):
    df, halves, folder = _halves(spark, tmp_path)
    calls, bad, cp = str(tmp_path / "calls"), str(tmp_path / "bad"), str(tmp_path / "cp")
    for run, half in enumerate(halves):
        half.repartition(2).write.parquet(str(folder / f"run={run}"))
        stream = read_message_stream(spark, str(folder), max_files_per_trigger=1)
        jobs.wait(jobs.start_decode(stream, calls, bad, cp))
    got = spark.read.parquet(calls).drop("batch_id")
    want = decode.decode_calls(df)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())
    assert spark.read.parquet(bad).count() == decode.malformed_messages(df).count()


def test_large_batches_are_decoded_in_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "TASK_RECORDS", 20)
    calls = messages(spark, [f"{NAMES['AA']},{i},1" for i in range(400)])
    calls.unionByName(calls.where("offset < 50")).write.parquet(str(tmp_path / "topic"))
    jobs.wait(jobs.start_decode(read_message_stream(spark, str(tmp_path / "topic")), str(tmp_path / "calls"),
                                str(tmp_path / "bad"), str(tmp_path / "cp")))
    rows = spark.read.parquet(str(tmp_path / "calls")).select("NumberOfCalls", F.input_file_name().alias("file")).collect()
    assert sorted(r.NumberOfCalls for r in rows) == list(range(400))
    assert len({r.file for r in rows}) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_live_daily_totals_match_batch(spark, tmp_path):
    df = read_messages(spark, os.path.join(tables_dir("sf0.001"), "call_messages.parquet"))
    folder = tmp_path / "topic"
    df.write.parquet(str(folder))
    table, cp = str(tmp_path / "table"), str(tmp_path / "cp")
    jobs.wait(jobs.start_live_daily_totals(read_message_stream(spark, str(folder)), table, cp))
    got = sorted(tuple(r) for r in jobs.newest_daily_totals(spark, table).collect())
    want = sorted(tuple(r) for r in totals.daily_totals(decode.decode_calls(df))
                  .select("Date", "Id", "Name", "Surname", "NumberOfCalls", "TotalSales").collect())
    assert got == want
    assert all(isinstance(r[-1], Decimal) for r in got)


def test_service_stops_on_request_and_resumes(spark, tmp_path):
    source, out, bad, cp = tmp_path / "topic", str(tmp_path / "reports"), str(tmp_path / "bad"), str(tmp_path / "cp")
    # Made-up records: day 1 closes once a record 10 minutes into day 2 arrives.
    messages(spark, [("AA,Ada,Stone,1,10", "2024-01-01 09:00"), "AA,Ada,Stone,x,1"]).write.parquet(str(source / "a"))
    marker = tmp_path / "stop"
    calls = {"n": 0}

    def stop_after_two_polls():
        calls["n"] += 1
        if calls["n"] >= 2:
            marker.touch()
        return marker.exists()

    jobs.serve_close_days(read_message_stream(spark, str(source)), read_message_stream(spark, str(source)),
                          out, bad, cp, stop_after_two_polls, pause_seconds=1)
    assert not [q for q in spark.streams.active]
    assert _report(spark, out) == set()
    messages(spark, [("BB,Ben,Rivers,1,5", "2024-01-02 00:10")], start=2).write.parquet(str(source / "b"))
    marker.unlink()
    calls["n"] = -20
    jobs.serve_close_days(read_message_stream(spark, str(source)), read_message_stream(spark, str(source)),
                          out, bad, cp, lambda: _report(spark, out) != set() or stop_after_two_polls(), pause_seconds=1)
    assert _report(spark, out) == {("2024-01-01", "AA", 1, "10.00", "551.00")}
    assert spark.read.parquet(bad).count() == 1


def test_quarantine_and_archive_write_each_record_once_across_restarts(spark, tmp_path):
    df, halves, folder = _halves(spark, tmp_path)
    q_out, a_out = str(tmp_path / "quarantine"), str(tmp_path / "archive")
    for run, half in enumerate(halves):
        half.repartition(2).write.parquet(str(folder / f"run={run}"))
        jobs.wait(jobs.start_quarantine(read_message_stream(spark, str(folder), max_files_per_trigger=1), q_out,
                                        str(tmp_path / "cp_q")))
        jobs.wait(jobs.start_archive(read_message_stream(spark, str(folder), max_files_per_trigger=1), a_out,
                                     str(tmp_path / "cp_a")))
    got_q = sorted(tuple(r) for r in spark.read.parquet(q_out).drop("batch_id").collect())
    assert got_q == sorted(tuple(r) for r in decode.malformed_messages(df).collect())
    archive = spark.read.parquet(a_out).select("topic", "partition", "offset", "value", "timestamp")
    want = df.select("topic", "partition", "offset", "value", "timestamp").distinct()
    assert archive.count() == want.count() == archive.distinct().count()
    assert archive.exceptAll(want).count() == 0


def test_order_intake_stream_publishes_each_form_once(spark, tmp_path):
    from incentives.operators import cleansing
    from incentives.sources.tables import read_order_entries, read_order_entry_stream

    forms = read_order_entries(spark, os.path.join(tables_dir("sf0.001"), "order_entries.parquet"))
    cut = F.lit("2026-03-18 00:00:00").cast("timestamp")
    folder, out, bad = tmp_path / "forms", str(tmp_path / "messages"), str(tmp_path / "bad")
    for run, half in enumerate([forms.where(F.col("EventTime") < cut), forms.where(F.col("EventTime") >= cut)]):
        half.repartition(2).write.parquet(str(folder / f"run={run}"))
        jobs.wait(jobs.start_order_intake(read_order_entry_stream(spark, str(folder), max_files_per_trigger=1),
                                          out, bad, str(tmp_path / "cp")))
    got = sorted((r["entry_id"], bytes(r["value"]).decode(), r["timestamp"])
                 for r in spark.read.parquet(out).collect())
    validated = cleansing.validate_orders(forms)
    want = sorted(tuple(r) for r in cleansing.order_messages(cleansing.orders_to_calls(validated)).collect())
    assert got == want
    assert spark.read.parquet(bad).count() == validated.where(~F.col("accepted")).count()


def test_close_days_without_copy_removal_counts_copies(spark, tmp_path):
    # Made-up export where one record was delivered twice.
    values = [("AA,Ada,Stone,1,10", "2024-01-01 09:00"), ("BB,Ben,Rivers,1,1", "2024-01-02 00:30")]
    df = messages(spark, values)
    df.unionByName(df.limit(1)).coalesce(1).write.parquet(str(tmp_path / "topic" / "part=0"))
    once, twice = str(tmp_path / "once"), str(tmp_path / "twice")
    jobs.wait(jobs.start_close_days(read_message_stream(spark, str(tmp_path / "topic")), once, str(tmp_path / "c1")))
    jobs.wait(jobs.start_close_days(read_message_stream(spark, str(tmp_path / "topic")), twice, str(tmp_path / "c2"),
                                    dedupe=False))
    assert _report(spark, once) == {("2024-01-01", "AA", 1, "10.00", "551.00")}
    assert _report(spark, twice) == {("2024-01-01", "AA", 2, "20.00", "552.00")}


def test_close_days_at_local_midnight(spark, tmp_path):
    from incentives.operators import bonus

    df = read_messages(spark, os.path.join(tables_dir("sf0.001"), "call_messages.parquet"))
    df.write.parquet(str(tmp_path / "topic"))
    out = str(tmp_path / "reports")
    jobs.wait(jobs.start_close_days(read_message_stream(spark, str(tmp_path / "topic")), out, str(tmp_path / "cp"),
                                    tz="Europe/Berlin"))
    got = {tuple(r) for r in read_daily_report(spark, out).collect()}
    want = {tuple(r) for r in bonus.daily_report(totals.daily_totals(decode.decode_calls(df), tz="Europe/Berlin"))
            .collect()}
    assert got and got <= want
    days = {r[-1] for r in got}
    assert {r for r in want if r[-1] in days} == got
    assert len({r[-1] for r in want}) - len(days) <= 1
