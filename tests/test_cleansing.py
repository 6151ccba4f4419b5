"""Order-form cleansing rules and the accept/reject split."""

from __future__ import annotations

from decimal import Decimal

from incentives.operators import cleansing
from incentives.operators.decode import decode_calls
from tests.helpers import entries, messages

# Made-up form fields: raw input and cleaned result (None = invalid).
IDS = [(" abc ", "ABC"), ("\tab-c_\t", "ABC"), ("ß", "SS"), ("AB1", None), ("a b", None), ("--", None), (None, None)]
NAMES = [("  aDA ", "Ada"), ("O'Brien", "Obrien"), ("Anne-Marie", "Annemarie"), ("'ada", None),
         ("Mary Ann", None), ("A", None), ("Łukasz", None), (None, None)]
EMAILS = [("A.b+c@Example.com", "A.b+c@Example.com"), ("a..b@x..example", "a..b@x..example"),
          (" a@example.com", None), ("a@example.com\n", None), ("a@example.c", None), ("a@example", None),
          (None, None)]
VALUES = [(" 12.5 ", "12.50"), ("1.005", "1.01"), ("1e3", "1000.00"), ("0.004", "0.00"), ("0", None),
          ("-3", None), ("12,50", None), ("NaN", None), ("Infinity", None), ("1e16", None), ("", None),
          ("0.0e5", None), ("12.5 EUR", None), ("+7", "7.00"), ("2d", "2.00"), (None, None)]


def _check(spark, column, cases, op):
    df = entries(spark, [{column: raw} for raw, _ in cases])
    got = {r["entry_id"]: r[column] for r in op(df).collect()}
    for i, (raw, want) in enumerate(cases, start=1):
        if want is not None and column == "OrderValue":
            want = Decimal(want)
        assert got[i] == want, (raw, got[i])


def test_ids(spark):
    _check(spark, "Id", IDS, cleansing.clean_ids)


def test_names(spark):
    for c in ("Name", "Surname", "ClientName", "ClientSurname"):
        _check(spark, c, NAMES, cleansing.clean_names)


def test_emails(spark):
    _check(spark, "ClientEmail", EMAILS, cleansing.validate_emails)


def test_order_values(spark):
    _check(spark, "OrderValue", VALUES, cleansing.clean_order_values)


GOOD = {"Id": "abc", "Name": "ada", "Surname": "stone", "ClientName": "ben", "ClientSurname": "lake",
        "ClientEmail": "b@lake.io", "Description": "made-up order, with a comma", "OrderValue": "12.5"}


def test_validate_orders_splits_every_form(spark):
    spoiled = [dict(GOOD)]
    for field, bad in [("Id", "AB1"), ("Name", "A"), ("Surname", None), ("ClientName", "Mary Ann"),
                       ("ClientSurname", "'x"), ("ClientEmail", " a@b.cd"), ("OrderValue", "0")]:
        spoiled.append({**GOOD, field: bad})
    spoiled.append({**GOOD, "Id": None, "OrderValue": "NaN"})
    spoiled.append({**GOOD, "Description": None})
    out = {r["entry_id"]: r for r in cleansing.validate_orders(entries(spark, spoiled)).collect()}
    assert len(out) == len(spoiled)
    assert out[1]["accepted"] and out[1]["errors"] == []
    assert [out[i]["errors"] for i in range(2, 9)] == [["Id"], ["Name"], ["Surname"], ["ClientName"],
                                                      ["ClientSurname"], ["ClientEmail"], ["OrderValue"]]
    assert out[9]["errors"] == ["Id", "OrderValue"] and not out[9]["accepted"]
    assert out[10]["accepted"]


def test_published_messages_decode_to_the_cleaned_order(spark):
    forms = entries(spark, [GOOD, {**GOOD, "OrderValue": "1e3"}, {**GOOD, "Id": "x1"}])
    calls = cleansing.orders_to_calls(cleansing.validate_orders(forms))
    msgs = cleansing.order_messages(calls).collect()
    assert sorted(r["value"] for r in msgs) == ["ABC,Ada,Stone,1,1000.00", "ABC,Ada,Stone,1,12.50"]
    back = decode_calls(messages(spark, [r["value"] for r in msgs]))
    assert sorted(r["TotalSales"] for r in back.collect()) == [Decimal("12.50"), Decimal("1000.00")]


def test_reject_summary_counts_every_field(spark):
    forms = entries(spark, [GOOD, {**GOOD, "Id": None}, {**GOOD, "Id": "1", "Name": "1"}])
    summary = dict(cleansing.intake_reject_summary(cleansing.validate_orders(forms)).collect())
    assert summary == {"Id": 2, "Name": 1, "Surname": 0, "ClientName": 0, "ClientSurname": 0,
                       "ClientEmail": 0, "OrderValue": 0, "any": 2}
