"""Readers for the order forms, payout policies and settle requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incentives.schema import BONUS_POLICIES, MESSAGE_ARRIVALS, ORDER_ENTRIES, SETTLE_REQUESTS
from incentives.sources.storage import stream_files
from incentives.sources.topic import spread


def read_order_entries(spark: SparkSession, path: str) -> DataFrame:
    """Order forms, spread over the cores by ``entry_id`` when the scan has few splits."""
    return spread(spark.read.schema(ORDER_ENTRIES).parquet(path), ("entry_id",))


def read_order_entry_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.format("parquet").schema(ORDER_ENTRIES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return stream_files(spark, reader, path)


def read_arrivals(spark: SparkSession, path: str) -> DataFrame:
    """When the broker received each record, with the partition typed as in the topic."""
    return spark.read.schema(MESSAGE_ARRIVALS).parquet(path).withColumn("partition", F.col("partition").cast("int"))


def read_policies(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BONUS_POLICIES).parquet(path)


def read_settle_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SETTLE_REQUESTS).parquet(path)
