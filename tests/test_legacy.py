"""The floating-point parity audit against a direct computation."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from incentives.operators.legacy import legacy_double_parity
from tests.helpers import messages

# Made-up day: half-cent commissions and unrounded amounts.
VALUES = ["AA,Ada,Stone,1,0.35", "BB,Ben,Lake,1,1.005", "BB,Ben,Lake,1,1.005", "CC,Cid,Moor,1,2.50",
          "DD,Dee,Hill,1,0.15", "EE,Eve,Wood,1,4000", "FF,Fay,Lake,1,0.05"]


def _half_up(x: float) -> Decimal:
    """Spark rounds a double by its shortest decimal text, half up."""
    return Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def test_parity_rows_are_exactly_the_differing_bonuses(spark):
    got = {r["Id"]: r for r in legacy_double_parity(messages(spark, VALUES)).collect()}
    sums = {}
    for v in VALUES:
        key, amount = v.split(",")[0], v.split(",")[4]
        sums[key] = sums.get(key, Decimal(0)) + Decimal(amount)
    order = sorted(sums, key=lambda k: (-sums[k].quantize(Decimal("0.01"), rounding=ROUND_HALF_UP), k))
    prizes = [550, 250, 100, 70, 30]
    want = {}
    for place, key in enumerate(order, start=1):
        prize = prizes[place - 1] if place <= 5 else 0
        exact_sales = sum(Decimal(v.split(",")[4]).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
                          for v in VALUES if v.startswith(key + ","))
        exact = (exact_sales * Decimal("0.10")).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) + prize
        legacy = float(_half_up(float(_half_up(float(sums[key]) * 0.1)) + float(prize)))
        if Decimal(str(legacy)).quantize(Decimal("0.01")) != exact:
            want[key] = (exact, legacy)
    assert set(got) == set(want)
    for key, (exact, legacy) in want.items():
        assert got[key]["Bonus"] == exact and abs(got[key]["LegacyBonus"] - legacy) < 1e-9
    assert "AA" in got
