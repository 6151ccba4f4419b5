"""Message decoding, the quarantine and the canonical encoding."""

from __future__ import annotations

from decimal import Decimal

import pytest

from incentives.operators import decode
from tests.helpers import messages

# Made-up messages: each input and the fields or first broken rule it gives.
CASES = [
    ("AB,Ada,Stone,1,12.5", ("AB", "Ada", "Stone", 1, "12.50")),
    ("AB,Ada,Stone,1,12.5,,", ("AB", "Ada", "Stone", 1, "12.50")),
    (",,,1,2", ("", "", "", 1, "2.00")),
    (" ab,Ada,Stone,+3, 2.5 ", (" ab", "Ada", "Stone", 3, "2.50")),
    ("AB,Ada,Stone,-1,-5", ("AB", "Ada", "Stone", -1, "-5.00")),
    ("AB,Ada,Stone,1,1.0E7", ("AB", "Ada", "Stone", 1, "10000000.00")),
    ("AB,Ada,Stone,1,2d", ("AB", "Ada", "Stone", 1, "2.00")),
    ("AB,Ada,Stone,1,1250E-2", ("AB", "Ada", "Stone", 1, "12.50")),
    ("AB,Ada,Stone,1,1.005", ("AB", "Ada", "Stone", 1, "1.01")),
    ("AB,Ada,Stone,1,-1.005", ("AB", "Ada", "Stone", 1, "-1.01")),
    ("AB,Ada,Stone,1,\t7\n", ("AB", "Ada", "Stone", 1, "7.00")),
    ("", "field_count"),
    ("AB,Ada,Stone,1", "field_count"),
    ("AB,Ada,Stone,1,", "field_count"),
    ('AB,"Ada,Jo",Stone,1,2', "field_count"),
    (",,,,", "field_count"),
    (None, "field_count"),
    ("AB,Ada,Stone, 1,2", "calls"),
    ("AB,Ada,Stone,1.0,2", "calls"),
    ("AB,Ada,Stone,2147483648,2", "calls"),
    ("AB,Ada,Stone,x,y", "calls"),
    ("AB,Ada,Stone,١,2", "calls"),
    ("AB,Ada,Stone,1,y", "sales"),
    ("AB,Ada,Stone,1,NaN", "sales"),
    ("AB,Ada,Stone,1,Infinity", "sales"),
    ("AB,Ada,Stone,1,1e16", "sales"),
    ("AB,Ada,Stone,1,12.5 EUR", "sales"),
    ("AB,Ada,Stone,1,0x1p3", "sales"),
    ("AB,Ada,Stone,1,12,50", "field_count"),
]


def test_decoding_rules(spark):
    df = messages(spark, [c[0] for c in CASES])
    calls = {r["offset"]: r for r in decode.decode_calls(df).collect()}
    bad = {r["offset"]: r for r in decode.malformed_messages(df).collect()}
    for i, (text, want) in enumerate(CASES):
        if isinstance(want, str):
            assert i not in calls, text
            assert bad[i]["reason"] == want, text
            assert bad[i]["value"] == text
        else:
            assert i not in bad, (text, bad.get(i))
            r = calls[i]
            assert (r["Id"], r["Name"], r["Surname"], r["NumberOfCalls"]) == want[:4], text
            assert r["TotalSales"] == Decimal(want[4]), text


def test_invalid_utf8_becomes_replacement_character(spark):
    # Made-up Latin-1 bytes inside an otherwise valid message.
    df = messages(spark, [b"AB,Kah\xe9,Stone,1,19.99"])
    (row,) = decode.decode_calls(df).collect()
    assert row["Name"] == "Kah�"


def test_copies_count_once_and_sides_are_disjoint(spark):
    df = messages(spark, ["AB,Ada,Stone,1,1", "bad"])
    copied = df.unionByName(df)
    calls = decode.decode_calls(copied)
    bad = decode.malformed_messages(copied)
    assert calls.count() == 1 and bad.count() == 1


def test_encode_round_trip(spark):
    df = messages(spark, [c[0] for c in CASES])
    calls = decode.decode_calls(df)
    encoded = decode.encode_calls(calls)
    values = {r["offset"]: r["value"] for r in encoded.collect()}
    assert values[0] == "AB,Ada,Stone,1,12.50"
    assert values[4] == "AB,Ada,Stone,-1,-5.00"
    assert values[5] == "AB,Ada,Stone,1,10000000.00"
    back = decode.decode_calls(messages(spark, [(values[k]) for k in sorted(values)]))
    cols = ["Id", "Name", "Surname", "NumberOfCalls", "TotalSales"]
    assert sorted(tuple(r) for r in back.select(cols).collect()) == sorted(tuple(r) for r in calls.select(cols).collect())


def test_strict_mode_fails_on_a_malformed_record(spark):
    good = messages(spark, ["AB,Ada,Stone,1,1", "CD,Ben,Lake,2,3.5"])
    strict = decode.decode_calls_strict(good)
    assert sorted(r["Id"] for r in strict.collect()) == ["AB", "CD"]
    with pytest.raises(Exception, match="calls"):
        decode.decode_calls_strict(messages(spark, ["AB,Ada,Stone,1,1", "AB,Ada,Stone,x,1"])).collect()


def test_encoding_refuses_a_key_with_a_comma(spark):
    calls = spark.createDataFrame(
        [("call-entries", 0, 0, "A,B", "Ada", "Stone", 1, Decimal("1.00"), None)],
        "topic STRING, partition INT, offset BIGINT, Id STRING, Name STRING, Surname STRING, "
        "NumberOfCalls INT, TotalSales DECIMAL(18,2), EventTime TIMESTAMP")
    with pytest.raises(Exception, match="cannot be encoded"):
        decode.encode_calls(calls).collect()


def test_on_error_switch(spark):
    df = messages(spark, ["AB,Ada,Stone,1,1", "AB,Ada,Stone,1"])
    assert decode.decode_calls(df, on_error="quarantine").count() == 1
    with pytest.raises(Exception, match="field_count"):
        decode.decode_calls(df, on_error="fail").collect()


def test_publish_calls_round_trip(spark, tmp_path):
    from incentives.sources.topic import read_published

    calls = decode.decode_calls(messages(spark, [c[0] for c in CASES]))
    out = str(tmp_path / "published")
    decode.publish_calls(calls, out)
    back = read_published(spark, out).selectExpr("CAST(value AS BINARY) AS value", "timestamp")
    back = back.selectExpr("value", "timestamp", "'call-entries' AS topic", "0 AS partition",
                           "monotonically_increasing_id() AS offset", "0 AS timestampType")
    cols = ["Id", "Name", "Surname", "NumberOfCalls", "TotalSales", "EventTime"]
    again = decode.decode_calls(back).select(cols)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in calls.select(cols).collect())
