"""Places and positions in the bonus order.

The order is TotalSales descending, NumberOfCalls descending, then the
employee key ascending by code point (Spark compares strings by their UTF-8
bytes, which is code point order).  Ties are never broken arbitrarily.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incentives.schema import KEYS
from incentives.sources.storage import materialize


def rank_order(keys: Sequence[str] = KEYS) -> list[Column]:
    return [F.col("TotalSales").desc(), F.col("NumberOfCalls").desc(), *[F.col(k).asc() for k in keys]]


def top_places(totals: DataFrame, k: int, by: Sequence[str] = ("Date",), keys: Sequence[str] = KEYS,
               name: str = "Place") -> DataFrame:
    """The first ``k`` places of every ``by`` group.

    Filtering ``row_number() <= k`` lets Spark plan a partial
    ``WindowGroupLimit`` before the shuffle, so each group's reducer receives
    at most ``k`` rows per input split instead of the whole group.
    """
    w = Window.partitionBy(*by).orderBy(*rank_order(keys))
    return totals.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def sales_range(resolution: int = 64):
    """A range index that never increases as TotalSales grows: ``resolution``
    ranges per doubling of the amount, mirrored for negative amounts.  Equal
    sales share a range, so ranges cut the bonus order without splitting ties."""
    s = F.col("TotalSales").cast("double")
    magnitude = F.floor(F.log2(F.abs(s) + F.lit(1.0)) * F.lit(resolution))
    return (-F.signum(s) * magnitude).cast("long")


def positions(totals: DataFrame, by: Sequence[str] = (), keys: Sequence[str] = KEYS, name: str = "Place",
              resolution: int = 64, reuse: bool = True) -> DataFrame:
    """Consecutive positions 1, 2, ... in the bonus order within each ``by`` group.

    A plain ``row_number`` would sort each whole group in one task.  Instead
    the rows are cut into narrow sales ranges (:func:`sales_range`), numbered
    inside each range in parallel, and shifted by the number of rows in the
    better ranges of the same group, taken from a small table of range
    counts.  The ranges follow the order, so the result equals one
    ``row_number`` over the group, with no extra pass over the data.  The
    numbered rows are materialized once, since both the counts and the
    result read them; pass ``reuse=False`` when ``totals`` is already
    persisted and numbering it twice is cheaper than writing it.
    """
    order = rank_order(keys)
    ranged = totals.withColumn("_range", sales_range(resolution))
    local = ranged.withColumn(
        "_i", F.row_number().over(Window.partitionBy(*by, "_range").orderBy(*order))
    )
    if reuse:
        local = materialize(local)
    before = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        local.groupBy(*by, "_range").agg(F.max("_i").alias("_n"))
        .withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .drop("_n")
    )
    return (
        local.join(offsets, [*by, "_range"])
        .withColumn(name, (F.col("_off") + F.col("_i")).cast("int"))
        .drop("_range", "_i", "_off")
    )


def leaderboard(totals: DataFrame, keys: Sequence[str] = KEYS, reuse: bool = True) -> DataFrame:
    """All-time totals with a unique ``Position`` in the bonus order."""
    return positions(totals, keys=keys, name="Position", reuse=reuse)


def rank_employees(totals: DataFrame, by: Sequence[str] = ("Date",), keys: Sequence[str] = KEYS) -> DataFrame:
    """Totals with their ``Place`` within each ``by`` group (normally the day)."""
    return positions(totals, by=by, keys=keys, name="Place")
