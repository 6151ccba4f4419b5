"""Payout policies from a table: what every policy would have paid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incentives.functions.money import cents, commission
from incentives.operators.bonus import with_places
from incentives.schema import KEYS, MONEY, MONEY_SUM


def what_if(totals: DataFrame, policies: DataFrame, by: Sequence[str] = ("Date",),
            keys: Sequence[str] = KEYS) -> DataFrame:
    """One row per policy and totals row, with that policy's Commission,
    Prize and Bonus; no rows without policies.

    A null share list (a draft) pays no prizes, like an empty one.  Places are
    computed once, for the longest prize list.  The policies reach the rows as
    one array, the value of a scalar subquery, so the rows are not shuffled.
    """
    prizes = F.transform("prize_shares", lambda share: cents(F.col("prize_pool") * share, MONEY))
    options = policies.select("policy_id", F.col("commission_rate").alias("rate"),
                              F.coalesce(prizes, F.array().cast("array<decimal(18,2)>")).alias("prizes"))
    longest = options.agg(F.max(F.size("prizes"))).first()[0] or 0
    placed = with_places(totals, longest, by, keys)
    option = options.agg(F.collect_list(F.struct("policy_id", "rate", "prizes"))).scalar()
    paired = placed.withColumn("_all", option).withColumn("_p", F.explode("_all"))
    prize = F.coalesce(F.try_element_at(F.col("_p.prizes"), F.col("Place")), F.lit(0).cast(MONEY)).cast(MONEY)
    return (
        paired.select(
            F.col("_p.policy_id").alias("policy_id"), *by, *keys, "NumberOfCalls", "TotalSales", "Place",
            commission(F.col("TotalSales"), F.col("_p.rate")).alias("Commission"),
            prize.alias("Prize"),
        )
        .withColumn("Bonus", (F.col("Commission") + F.col("Prize")).cast(MONEY_SUM))
    )
