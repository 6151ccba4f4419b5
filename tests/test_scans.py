"""Blocked scans against brute force, with blocks small enough to matter."""

from __future__ import annotations

import datetime as dt
import random

from incentives.operators import audits, repeats
from incentives.operators.scans import max_before
from tests.helpers import entries


def test_max_before_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [(p, o, rnd.randint(0, 1000)) for p in range(3) for o in rnd.sample(range(5000), 400)]
    df = spark.createDataFrame(rows, "p INT, o BIGINT, v INT")
    got = {(r["p"], r["o"]): r["ahead"] for r in max_before(df, ("p",), "o", "v", "ahead", block=16).collect()}
    for p, o, _ in rows:
        earlier = [v for q, oo, v in rows if q == p and oo < o]
        assert got[(p, o)] == (max(earlier) if earlier else None)


def test_late_messages_follow_the_day_rule(spark):
    from pyspark.sql import functions as F

    from incentives.operators.decode import decode_calls
    from tests.helpers import messages

    # Made-up topic, one record a minute: day 1 closes with the fourth, 10 minutes past midnight.
    msgs = messages(spark, [("AA,Ada,Stone,1,1", "2024-01-01 23:00"), ("AA,Ada,Stone,1,1", "2024-01-02 00:09"),
                            ("AA,Ada,Stone,1,1", "2024-01-01 23:30"), ("AA,Ada,Stone,1,1", "2024-01-02 00:10"),
                            ("AA,Ada,Stone,1,1", "2024-01-01 23:59"), ("AA,Ada,Stone,1,1", "2023-12-30 08:00"),
                            ("AA,Ada,Stone,1,1", "2024-01-02 00:00"), ("AA,Ada,Stone,1,1", "2024-01-01 12:00")])
    arrivals = msgs.select("topic", "partition", "offset", F.timestamp_micros(F.col("offset") * 60_000_000).alias("arrived_at"))
    # The last record is missing from the log and the one before it is in time, but both came after day 1 had closed.
    arrivals = arrivals.where("offset < 7").unionByName(arrivals.where("offset = 1"))
    dropped = audits.late_messages_dropped(audits.mark_late(audits.with_arrivals(decode_calls(msgs), arrivals, block=2)))
    assert [r["offset"] for r in dropped.orderBy("offset").collect()] == [4, 5, 7]
    dropped = dropped.where("offset <> 5")
    assert dropped.where(F.col("Date") != F.lit("2024-01-01").cast("date")).count() == 0


def test_repeated_forms_across_block_boundaries(spark):
    base = {"Id": "ab", "Name": "ada", "Surname": None, "ClientName": "c", "ClientSurname": "d",
            "ClientEmail": None, "Description": "x", "OrderValue": "1"}
    start = dt.datetime(2024, 1, 1, 0, 0, 55)
    # Made-up forms: a run of 4 submissions 8 seconds apart crossing minute blocks, then a gap, then 2 more.
    times = [start + dt.timedelta(seconds=8 * i) for i in range(4)] + [start + dt.timedelta(seconds=100),
                                                                      start + dt.timedelta(seconds=105)]
    forms = [{**base, "EventTime": t} for t in times] + [{**base, "Name": "other", "EventTime": times[1]}]
    df = entries(spark, forms)
    got = {r["entry_id"]: (r["first_entry_id"], r["gap_us"])
           for r in repeats.repeated_order_forms(df, block_us=60_000_000).collect()}
    assert got == {2: (1, 8_000_000), 3: (1, 8_000_000), 4: (1, 8_000_000), 6: (5, 5_000_000)}


def test_repeated_forms_match_brute_force_with_tiny_blocks(spark):
    rnd = random.Random(11)
    contents = [{"Id": "a", "Name": None, "Surname": "s", "ClientName": None, "ClientSurname": None,
                 "ClientEmail": None, "Description": None, "OrderValue": "1"},
                {"Id": "a", "Name": "n", "Surname": "s", "ClientName": None, "ClientSurname": None,
                 "ClientEmail": None, "Description": "made-up, with a comma", "OrderValue": "1"},
                {"Id": None, "Name": None, "Surname": None, "ClientName": None, "ClientSurname": None,
                 "ClientEmail": None, "Description": None, "OrderValue": None}]
    start = dt.datetime(2024, 1, 1)
    forms = [{**rnd.choice(contents), "EventTime": start + dt.timedelta(seconds=rnd.choice([0, 3, 7]) + 4 * i)}
             for i in range(120)]
    df = entries(spark, forms)
    got = {r["entry_id"]: (r["first_entry_id"], r["gap_us"])
           for r in repeats.repeated_order_forms(df, block_us=7_000_000).collect()}

    want, groups = {}, {}
    for i, f in enumerate(forms, start=1):
        groups.setdefault(tuple(f[c] for c in repeats.CONTENT), []).append((f["EventTime"], i))
    for rows in groups.values():
        rows.sort()
        first = None
        for k, (t, i) in enumerate(rows):
            gap = (t - rows[k - 1][0]) // dt.timedelta(microseconds=1) if k else None
            if gap is not None and gap <= 10_000_000:
                want[i] = (first, gap)
            else:
                first = i
    assert got == want
