"""Approximate monitoring aggregates stay within their stated error."""

from __future__ import annotations

from pyspark.sql import functions as F

from incentives.functions.days import utc_day
from incentives.operators import approx
from incentives.plans import inputs
from tests.conftest import tables_dir


def test_estimates_within_bounds(spark):
    calls = inputs.calls(spark, tables_dir("sf0.01"))
    exact = {r["Date"]: r["n"] for r in calls.groupBy(utc_day(F.col("EventTime")).alias("Date"))
             .agg(F.countDistinct("Id", "Name", "Surname").alias("n")).collect()}
    est = {r["Date"]: r["active_estimate"] for r in approx.approx_active_employees(calls).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)

    values = {}
    for r in calls.select(utc_day(F.col("EventTime")).alias("d"), "TotalSales").collect():
        values.setdefault(r["d"], []).append(float(r["TotalSales"]))
    for r in approx.approx_order_value_quantiles(calls).collect():
        xs = sorted(values[r["Date"]])
        n = len(xs)
        assert r["records"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1

    total = calls.count()
    shares = {r["Id"]: r["n"] / total for r in calls.groupBy("Id").agg(F.count("*").alias("n")).collect()}
    hitters = {r["Id"]: r["share_estimate"] for r in approx.heavy_hitters(calls).collect()}
    assert {i for i, s in shares.items() if s >= 0.02} <= set(hitters)
    assert all(shares[i] >= 0.018 and abs(hitters[i] - shares[i]) <= 0.002 for i in hitters)
