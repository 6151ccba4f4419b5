"""Bonus policy: commission rate, prize pool and the pool's shares per place."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from incentives.schema import MONEY, RATE


@dataclass(frozen=True)
class BonusPolicy:
    """A payout rule.  Every employee gets ``rate`` of the day's sales; the
    employee in place ``i`` (1-based) also gets ``pool * shares[i-1]``."""

    rate: Decimal = Decimal("0.10")
    pool: Decimal = Decimal("1000.00")
    shares: tuple[Decimal, ...] = (
        # The rule in force: 55%, 25%, 10%, 7% and 3% of the pool for places 1 to 5.
        Decimal("0.55"), Decimal("0.25"), Decimal("0.10"), Decimal("0.07"), Decimal("0.03"),
    )

    @property
    def k(self) -> int:
        """Number of paid places."""
        return len(self.shares)

    def prizes(self) -> list[Decimal]:
        """Prize per place, rounded to cents with halves away from zero."""
        return [(self.pool * s).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for s in self.shares]

    def rate_col(self) -> Column:
        return F.lit(self.rate).cast(RATE)

    def prize_array(self) -> Column:
        """The prizes as an ``ARRAY<DECIMAL(18,2)>`` literal; empty when there are no places."""
        if not self.prizes():
            return F.array().cast("array<decimal(18,2)>")
        return F.array(*[F.lit(p).cast(MONEY) for p in self.prizes()])


STANDARD = BonusPolicy()
