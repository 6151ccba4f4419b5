"""Commission, prizes and the daily bonus report.

Bonus = TotalSales x rate, rounded to cents with halves away from zero, plus
the prize of the employee's place; places after the last prize get none, and
with fewer employees than prizes the rest of the pool stays unpaid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incentives.functions.money import cents, commission
from incentives.operators.ranking import top_places
from incentives.policy import STANDARD, BonusPolicy
from incentives.schema import KEYS, MONEY, MONEY_SUM
from incentives.sources.storage import materialize

REPORT_COLUMNS = (*KEYS, "NumberOfCalls", "TotalSales", "Bonus", "Date")


def prize_schedule(policies: DataFrame) -> DataFrame:
    """One row per policy and place: ``Prize = prize_pool x share`` in cents.
    Empty or null share lists give no rows."""
    return policies.select(
        "policy_id", "prize_pool", F.posexplode("prize_shares").alias("_pos", "_share")
    ).select(
        "policy_id",
        (F.col("_pos") + 1).cast("int").alias("Place"),
        cents(F.col("prize_pool") * F.col("_share"), MONEY).alias("Prize"),
    )


def base_bonus(totals: DataFrame, policy: BonusPolicy = STANDARD) -> DataFrame:
    """Add ``Commission``: the policy's share of TotalSales, in cents."""
    return totals.withColumn("Commission", commission(F.col("TotalSales"), policy.rate_col()))


def with_places(totals: DataFrame, k: int, by: Sequence[str] = ("Date",), keys: Sequence[str] = KEYS,
                reuse: bool = True) -> DataFrame:
    """Add ``Place`` for the first ``k`` places of each group (null below them).

    Only the top ``k`` rows per group are ranked (a partial group limit runs
    before the shuffle) and joined back to the totals on the group and key.
    The totals are materialized once because both sides read them; the
    winners side is small: k rows for each calendar day are broadcast, and for
    other groups adaptive execution decides after measuring them.
    Pass ``reuse=False`` when the totals are already persisted.
    """
    if k <= 0:
        return totals.withColumn("Place", F.lit(None).cast("int"))
    if reuse:
        totals = materialize(totals)
    winners = top_places(totals, k, by, keys).select(*by, *keys, "Place")
    if tuple(by) == ("Date",):
        winners = F.broadcast(winners)
    return totals.join(winners, [*by, *keys], "left")


def round_totals(totals: DataFrame) -> DataFrame:
    """Round TotalSales to cents, halves away from zero, for totals whose
    amounts did not come in cents."""
    return totals.withColumn("TotalSales", cents(F.col("TotalSales")))


def prize_for_place(ranked: DataFrame, policy: BonusPolicy = STANDARD) -> DataFrame:
    """Add ``Prize``: the policy's prize for ``Place``, 0 after the last paid
    place or without a place (a lookup in an array literal, no UDF)."""
    prize = F.coalesce(F.try_element_at(policy.prize_array(), F.col("Place")), F.lit(0).cast(MONEY))
    return ranked.withColumn("Prize", prize.cast(MONEY))


def top_k_bonus(ranked: DataFrame, policy: BonusPolicy = STANDARD) -> DataFrame:
    """Add ``Prize`` and ``Bonus`` = Commission + Prize to ranked rows that
    carry their ``Commission``; rows below the paid places keep their commission."""
    return prize_for_place(ranked, policy).withColumn(
        "Bonus", (F.col("Commission") + F.col("Prize")).cast(MONEY_SUM))


def settle(totals: DataFrame, policy: BonusPolicy = STANDARD, by: Sequence[str] = ("Date",),
           keys: Sequence[str] = KEYS, reuse: bool = True) -> DataFrame:
    """Totals with ``Place`` (paid places only), ``Commission``, ``Prize`` and ``Bonus``."""
    return top_k_bonus(base_bonus(with_places(totals, policy.k, by, keys, reuse), policy), policy)


def bonus_report(settled: DataFrame) -> DataFrame:
    """The report's columns; the place is not part of it."""
    return settled.select(*REPORT_COLUMNS)


def daily_report(totals: DataFrame, policy: BonusPolicy = STANDARD, reuse: bool = True) -> DataFrame:
    """Daily totals -> the daily bonus report."""
    return bonus_report(settle(totals, policy, reuse=reuse))
