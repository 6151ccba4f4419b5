"""Declared schemas of the tables this library reads and produces.

Readers always pass one of these to ``spark.read.schema(...)`` so no job
depends on schema inference, and streaming sources get the schema they need.
"""

from pyspark.sql import types as T

KEYS = ("Id", "Name", "Surname")
"""The employee key: one ID with two spellings of a name is two employees."""

RECORD_KEY = ("topic", "partition", "offset")
"""A topic record is identified by these; rows sharing them are copies."""

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)
RATE = T.DecimalType(9, 6)

MESSAGES = T.StructType([
    T.StructField("value", T.BinaryType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestampType", T.IntegerType()),
])

MESSAGE_ARRIVALS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.LongType()),
    T.StructField("offset", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
])

ORDER_ENTRIES = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("Id", T.StringType()),
    T.StructField("Name", T.StringType()),
    T.StructField("Surname", T.StringType()),
    T.StructField("ClientName", T.StringType()),
    T.StructField("ClientSurname", T.StringType()),
    T.StructField("ClientEmail", T.StringType()),
    T.StructField("Description", T.StringType()),
    T.StructField("OrderValue", T.StringType()),
    T.StructField("EventTime", T.TimestampType()),
])

BONUS_POLICIES = T.StructType([
    T.StructField("policy_id", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("commission_rate", RATE),
    T.StructField("prize_pool", MONEY),
    T.StructField("prize_shares", T.ArrayType(RATE)),
])

SETTLE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("kind", T.StringType()),
    T.StructField("requested_by", T.StringType()),
    T.StructField("settle_date", T.DateType()),
])

CALLS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("Id", T.StringType()),
    T.StructField("Name", T.StringType()),
    T.StructField("Surname", T.StringType()),
    T.StructField("NumberOfCalls", T.IntegerType()),
    T.StructField("TotalSales", MONEY),
    T.StructField("EventTime", T.TimestampType()),
])

REPORT = T.StructType([
    T.StructField("Id", T.StringType()),
    T.StructField("Name", T.StringType()),
    T.StructField("Surname", T.StringType()),
    T.StructField("NumberOfCalls", T.LongType()),
    T.StructField("TotalSales", MONEY_SUM),
    T.StructField("Bonus", MONEY_SUM),
    T.StructField("Date", T.DateType()),
])

DAILY_TOTALS = T.StructType([
    T.StructField("Date", T.DateType()),
    *[T.StructField(k, T.StringType()) for k in KEYS],
    T.StructField("NumberOfCalls", T.LongType()),
    T.StructField("TotalSales", MONEY_SUM),
])

QUARANTINE = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("reason", T.StringType()),
])
