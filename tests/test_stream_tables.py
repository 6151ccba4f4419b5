"""What streams store: bounded, read by what is named as current, and right after a repeated batch."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from incentives.schema import RECORD_KEY
from incentives.sources.reports import read_daily_report
from incentives.sources.topic import read_message_stream
from incentives.sources.versions import Version, current_version, publish, version_before
from incentives.streaming import jobs
from incentives.streaming.seen import MOST_FOLDERS, remember, without_seen
from tests.helpers import messages


def test_a_repeated_batch_starts_from_the_version_before_it(spark, tmp_path):
    table = str(tmp_path / "a table")
    assert current_version(spark, table) == version_before(spark, table, 0) == Version()
    first, second = Version(0, {"é": ["x"]}), Version(1, {"é": ["x", "y"]})
    publish(spark, table, first, Version())
    publish(spark, table, second, first)
    assert current_version(spark, table) == version_before(spark, table, 2) == second
    assert version_before(spark, table, 1) == first
    publish(spark, table, second, first)
    assert version_before(spark, table, 1) == first
    assert [f for f in os.listdir(table) if not f.startswith(".")] == ["current.json"]


def size_of(folders):
    return sum(os.path.getsize(os.path.join(f, n)) for f in folders for n in os.listdir(f) if n.endswith(".parquet"))


def test_the_index_of_seen_records_stays_small(spark, tmp_path):
    index, per_day, days = str(tmp_path / "seen"), 40_000, MOST_FOLDERS + 2

    def day(n):
        return spark.range(n * per_day, (n + 1) * per_day).select(
            F.concat(F.lit("t"), F.col("id") % 2).alias("topic"), F.lit(3).alias("partition"), F.floor(F.col("id") / 2).alias("offset"))

    for n in range(days):
        assert without_seen(day(n), day(n), index, n).count() == per_day
        remember(day(n), index, n)
    folders = current_version(spark, index).parts["seen"]
    assert len(folders) <= MOST_FOLDERS
    # A record takes less than a tenth of a byte.
    assert size_of(folders) < per_day * days / 10
    # Copies of records from the first and the last day, and one new record, in one batch.
    late = day(0).limit(5).unionByName(day(days - 1).limit(5)).unionByName(day(days).limit(1))
    assert without_seen(late, late, index, days).collect() == day(days).limit(1).collect()
    # The last batch, when repeated, still takes its own records for new.
    assert without_seen(day(days - 1), day(days - 1), index, days - 1).count() == per_day


def test_offsets_at_the_edges_of_bitmaps(spark, tmp_path):
    offsets = [0, 1, 7, 8, 9, 32_767, 32_768, 32_769, 65_536, 65_537, 2**40]
    table = lambda values: spark.createDataFrame([("t", 0, v) for v in values], "topic string, partition int, offset long")
    remember(table(offsets), str(tmp_path), 0)
    around = sorted({o + d for o in offsets for d in (-1, 0, 1, 8) if o + d >= 0})
    left = without_seen(table(around), table(around), str(tmp_path), 1).collect()
    assert sorted(r.offset for r in left) == [o for o in around if o not in offsets]


def test_a_repeated_batch_changes_no_totals(spark, tmp_path):
    # Made-up messages; the second file repeats a record of the first.
    source, snap, cp = tmp_path / "topic", str(tmp_path / "snap"), tmp_path / "cp"
    first = messages(spark, [("AA,Ann,Lee,1,5", "2024-01-01 10:00"), ("BB,Bea,Ray,2,9", "2024-01-01 11:00")])
    second = messages(spark, [("AA,Ann,Lee,1,7", "2024-01-02 10:00")], start=2).unionByName(first.limit(1))

    def board():
        jobs.wait(jobs.start_live_leaderboard(read_message_stream(spark, str(source)), snap, str(cp)))
        return [(r.Position, r.Id, r.NumberOfCalls, str(r.TotalSales)) for r in jobs.leaderboard_snapshot(spark, snap).orderBy("Position").collect()]

    first.write.parquet(str(source / "1"))
    assert board() == [(1, "BB", 2, "9.00"), (2, "AA", 1, "5.00")]
    second.write.parquet(str(source / "2"))
    want = [(1, "AA", 2, "12.00"), (2, "BB", 2, "9.00")]
    assert board() == want
    # Without its commit, Spark takes the last batch for unfinished and repeats it.
    last = max((n for n in os.listdir(cp / "commits") if n.isdigit()), key=int)
    os.remove(cp / "commits" / last)
    os.remove(cp / "commits" / f".{last}.crc")
    assert board() == want
    assert all(current_version(spark, snap).parts["leaderboard"][0] in f for f in jobs.leaderboard_snapshot(spark, snap).inputFiles())


def test_a_closed_day_is_one_folder(spark, tmp_path):
    # Made-up messages: each step adds a file to the topic.
    steps = [[("AA,Ann,Lee,1,5", "2024-01-01 10:00")], [("AA,Ann,Lee,1,6", "2024-01-01 12:00"), ("BB,Bea,Ray,1,1", "2024-01-01 12:00")],
             [("AA,Ann,Lee,1,7", "2024-01-02 00:05")], [("BB,Bea,Ray,1,2", "2024-01-01 23:59")], [("BB,Bea,Ray,1,30", "2024-01-02 09:00")]]
    source, table, report = tmp_path / "topic", str(tmp_path / "totals"), str(tmp_path / "report")
    for n, step in enumerate(steps):
        messages(spark, step, start=10 * n).write.parquet(str(source / str(n)))
        jobs.wait(jobs.start_live_daily_totals(read_message_stream(spark, str(source)), table, str(tmp_path / "cp")))
    days = current_version(spark, table).parts
    assert len(days["2024-01-01"]) == 1 and len(days["2024-01-02"]) == 2
    rows = sorted((str(r.Date), r.Id, r.NumberOfCalls, str(r.TotalSales)) for r in jobs.newest_daily_totals(spark, table).collect())
    assert rows == [("2024-01-01", "AA", 2, "11.00"), ("2024-01-01", "BB", 2, "3.00"), ("2024-01-02", "AA", 1, "7.00"), ("2024-01-02", "BB", 1, "30.00")]
    jobs.settle_running_day(spark, table, report)
    paid = {(str(r.Date), r.Id, str(r.Bonus)) for r in read_daily_report(spark, report).collect()}
    assert paid == {("2024-01-02", "BB", "553.00"), ("2024-01-02", "AA", "250.70")}
