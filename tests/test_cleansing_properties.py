"""Form cleansing agrees with a direct statement of the rules on generated input."""

from __future__ import annotations

import re
import string
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from incentives.operators import cleansing
from tests.helpers import entries

EDGE = "".join(chr(c) for c in range(0x21))
NO_PUNCT = str.maketrans("", "", string.punctuation)
AMOUNT = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?")


def clean_id(raw):
    if raw is None:
        return None
    v = raw.strip(EDGE).upper().translate(NO_PUNCT)
    return v if re.fullmatch(r"[A-Z]+", v) else None


def clean_name(raw):
    if raw is None:
        return None
    v = raw.strip(EDGE).lower()
    v = (v[:1].upper() + v[1:]).translate(NO_PUNCT)
    return v if re.fullmatch(r"[A-Z][a-z]+", v) else None


def clean_value(raw):
    if raw is None:
        return None
    v = raw.strip(EDGE)
    if not AMOUNT.fullmatch(v):
        return None
    try:
        exact = Decimal(v.rstrip("dDfF"))
        if exact <= 0:
            return None
        cents = exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return cents if cents < Decimal(10) ** 16 else None


# Made-up typed input: letters, case, punctuation, spaces and a few non-ASCII letters.
word = st.one_of(st.none(), st.text(alphabet="aBzß' -_.\t\nÅ1é", max_size=8))
value = st.one_of(st.none(), st.tuples(
    st.sampled_from(["", " ", "\t"]),
    st.one_of(st.decimals(min_value=-10**17, max_value=10**17, allow_nan=False, allow_infinity=False,
                          places=4).map(str),
              st.sampled_from(["0", "0.004", "0.0e5", "+.5", "1e16", "12,50", "NaN", "Infinity", "", "1e-400"])),
    st.sampled_from(["", "d", " EUR"])).map("".join))


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(word, word, value), min_size=40, max_size=120))
def test_cleansing_matches_the_rules(spark, forms):
    df = entries(spark, [{"Id": i, "Name": n, "OrderValue": v} for i, n, v in forms])
    ids = {r["entry_id"]: r["Id"] for r in cleansing.clean_ids(df).collect()}
    names = {r["entry_id"]: r["Name"] for r in cleansing.clean_names(df).collect()}
    values = {r["entry_id"]: r["OrderValue"] for r in cleansing.clean_order_values(df).collect()}
    for k, (i, n, v) in enumerate(forms, start=1):
        assert ids[k] == clean_id(i), repr(i)
        assert names[k] == clean_name(n), repr(n)
        assert values[k] == clean_value(v), repr(v)
