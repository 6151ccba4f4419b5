"""Decoding agrees with a direct statement of the rules on generated messages."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from incentives.operators import decode
from tests.helpers import messages

EDGE = "".join(chr(c) for c in range(0x21))
AMOUNT = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?")


def expected(text):
    """The rules, one by one: the decoded fields, or the first rule broken."""
    if text is None:
        return "field_count"
    parts = text.rstrip(",").split(",")
    if len(parts) != 5:
        return "field_count"
    if not re.fullmatch(r"[+-]?[0-9]+", parts[3]) or not -2**31 <= int(parts[3]) < 2**31:
        return "calls"
    amount = parts[4].strip(EDGE)
    if not AMOUNT.fullmatch(amount):
        return "sales"
    try:
        cents = Decimal(amount.rstrip("dDfF")).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return "sales"
    if abs(cents) >= Decimal(10) ** 16:
        return "sales"
    return (parts[0], parts[1], parts[2], int(parts[3]), cents)


# Made-up message pieces, including malformed ones.
key = st.text(alphabet="AbZé ,\t\"'-", max_size=6)
calls = st.one_of(st.integers(-5, 5).map(str), st.sampled_from(["+1", " 1", "1.0", "2147483647", "2147483648",
                                                                 "-2147483648", "x", "", "٣", "007"]))
number = st.one_of(
    st.decimals(min_value=-10**17, max_value=10**17, allow_nan=False, allow_infinity=False, places=3).map(str),
    st.sampled_from(["1.005", "-1.005", "0.004", "1e16", "9999999999999999.995", "1.0E7", "1250E-2", ".5", "5.",
                     "NaN", "Infinity", "0x1p3", "12,50", "12.5 EUR", "", "1e-400", "1e400", "+.5e1"]),
)
amount = st.tuples(st.sampled_from(["", " ", "\t", "\n"]), number, st.sampled_from(["", "d", "F", "dd"]),
                   st.sampled_from(["", " ", "\x00"])).map("".join)
message = st.one_of(
    st.tuples(key, key, key, calls, amount, st.sampled_from(["", ",", ",,", ",x"]))
    .map(lambda t: ",".join(t[:5]) + t[5]),
    st.text(alphabet="a1,. ", max_size=12),
    st.none(),
)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(message, min_size=50, max_size=150))
def test_decoding_matches_the_rules(spark, texts):
    df = messages(spark, texts)
    got = {r["offset"]: (r["Id"], r["Name"], r["Surname"], r["NumberOfCalls"], r["TotalSales"])
           for r in decode.decode_calls(df).collect()}
    got.update({r["offset"]: r["reason"] for r in decode.malformed_messages(df).collect()})
    for i, text in enumerate(texts):
        assert got[i] == expected(text), repr(text)
