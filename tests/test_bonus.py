"""Totals, places and pay on one made-up day, plus ranking properties."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from incentives.operators import bonus, decode, ranking, summaries, totals
from incentives.policy import BonusPolicy
from tests.helpers import messages

# Made-up messages for one day (F4): ties, a half cent, a reused ID, a tiny total.
DAY = [
    "AA,Ada,Stone,1,600.0", "AA,Ada,Stone,1,400.0", "BB,Ben,Rivers,1,500.0", "CC,Cleo,Marsh,1,250.0",
    "CC,Cleo,Marsh,1,250.0", "DD,Dev,Hill,1,200.05", "EE,Eli,Wood,1,100.0", "FF,Fay,Lake,1,100.0",
    "AA,Adda,Stone,1,0.1", "AA,Adda,Stone,1,0.2", "GG,Gus,Field,1,0.35",
]
EXPECTED = [
    ("AA", "Ada", "Stone", 2, "1000.00", "650.00"),
    ("CC", "Cleo", "Marsh", 2, "500.00", "300.00"),
    ("BB", "Ben", "Rivers", 1, "500.00", "150.00"),
    ("DD", "Dev", "Hill", 1, "200.05", "90.01"),
    ("EE", "Eli", "Wood", 1, "100.00", "40.00"),
    ("FF", "Fay", "Lake", 1, "100.00", "10.00"),
    ("GG", "Gus", "Field", 1, "0.35", "0.04"),
    ("AA", "Adda", "Stone", 2, "0.30", "0.03"),
]


def _daily(spark, values):
    return totals.daily_totals(decode.decode_calls(messages(spark, values)))


def test_golden_day(spark):
    settled = bonus.settle(_daily(spark, DAY))
    rows = sorted(settled.collect(), key=lambda r: (r["Place"] or 99, -r["TotalSales"], r["Id"], r["Name"]))
    got = [(r["Id"], r["Name"], r["Surname"], r["NumberOfCalls"], str(r["TotalSales"]), str(r["Bonus"]))
           for r in rows]
    assert got == EXPECTED
    assert {str(r["Date"]) for r in rows} == {"2024-01-01"}


def test_fewer_employees_than_prizes(spark):
    daily = _daily(spark, DAY[:3])
    got = sorted((r["Id"], str(r["Bonus"])) for r in bonus.daily_report(daily).collect())
    assert got == [("AA", "650.00"), ("BB", "300.00")]
    (unpaid,) = summaries.unpaid_prize_pool(daily).collect()
    assert (unpaid["employees"], unpaid["paid"], unpaid["unpaid"]) == (2, Decimal("800.00"), Decimal("200.00"))


def test_tie_audit_names_the_deciding_rule(spark):
    ties = {r["Place"]: r["decided_by"] for r in summaries.tie_audit(_daily(spark, DAY)).collect()}
    assert ties == {2: "calls", 5: "key"}


def test_policy_prizes_round_half_away_from_zero():
    p = BonusPolicy(Decimal("0.1"), Decimal("1000.00"), (Decimal("0.333333"), Decimal("0.0000005")))
    assert p.prizes() == [Decimal("333.33"), Decimal("0.00")]


def test_positions_equal_a_plain_row_number(spark):
    rnd = random.Random(7)
    rows = []
    for day in range(3):
        for e in range(300):
            sales = rnd.choice([Decimal(0), Decimal("-12.50"), Decimal(rnd.randint(-500, 5000000)) / 100,
                                Decimal("100.00")])
            rows.append((day, f"E{e % 40}", f"N{e}", "S", rnd.randint(-1, 3), sales))
    df = spark.createDataFrame(rows, "Date INT, Id STRING, Name STRING, Surname STRING, NumberOfCalls BIGINT, "
                                     "TotalSales DECIMAL(28,2)")
    want = df.withColumn("Place", F.row_number().over(
        Window.partitionBy("Date").orderBy(*ranking.rank_order())))
    for reuse in (True, False):
        got = ranking.positions(df, by=("Date",), resolution=4, reuse=reuse)
        assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())
    whole = ranking.positions(df, name="Position")
    assert sorted(r["Position"] for r in whole.collect()) == list(range(1, len(rows) + 1))


def test_report_does_not_depend_on_input_order(spark):
    df = messages(spark, DAY)
    a = bonus.daily_report(totals.daily_totals(decode.decode_calls(df)))
    b = bonus.daily_report(totals.daily_totals(decode.decode_calls(df.repartition(3).orderBy(F.rand(1)))))
    assert sorted(a.collect()) == sorted(b.collect())


def test_round_totals_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("1.005"),), (Decimal("-1.005"),), (Decimal("2.004"),)],
                               "TotalSales DECIMAL(38,3)")
    got = [r["TotalSales"] for r in bonus.round_totals(df).collect()]
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("2.00")]


def test_latest_day_skips_a_day_of_only_malformed_records(spark):
    from incentives.plans.report_jobs import latest_call_day

    # Made-up topic: the newest record is malformed and alone on its day.
    msgs = messages(spark, [("AA,Ada,Stone,1,1", "2024-01-01 10:00"), ("AA,Ada,Stone,1,2", "2024-01-02 23:00"),
                            ("AA,Ada,Stone,x,2", "2024-01-03 08:00")])
    assert str(latest_call_day(spark, msgs)) == "2024-01-02"
    only_bad_recent = messages(spark, [("AA,Ada,Stone,1,1", "2024-01-01 10:00"), ("bad", "2024-01-02 01:00")])
    assert str(latest_call_day(spark, only_bad_recent)) == "2024-01-01"
    assert latest_call_day(spark, messages(spark, ["bad", None])) is None


def test_unpaid_pool_without_prizes(spark):
    policy = BonusPolicy(Decimal("0.12"), Decimal("0.00"), ())
    (row,) = summaries.unpaid_prize_pool(_daily(spark, DAY[:3]), policy).collect()
    assert (row["employees"], row["paid"], row["unpaid"]) == (2, Decimal("0.00"), Decimal("0.00"))
    report = {r["Id"]: r["Bonus"] for r in bonus.daily_report(_daily(spark, DAY[:3]), policy).collect()}
    assert report == {"AA": Decimal("120.00"), "BB": Decimal("60.00")}
