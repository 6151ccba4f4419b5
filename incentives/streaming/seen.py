"""Which topic records a stream has already handled.

Offsets count up within a partition, so the records seen are kept as bitmaps:
one bit for each offset, 32,768 offsets to a row.  Rows whose bits are all set
shrink to a few bytes when written, so the index stays small however long the
stream runs, and a copy is recognized however late it comes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incentives.functions.bitmaps import has_bit
from incentives.schema import RECORD_KEY
from incentives.sources.versions import Version, publish, version_before

INDEX = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("bucket", T.LongType()), T.StructField("bits", T.BinaryType()),
])
BUCKET = ("topic", "partition", "bucket")
MOST_FOLDERS = 16
"""An index in more folders is written anew as one."""


def _read(spark: SparkSession, version: Version) -> DataFrame:
    """The bitmaps of a version: one row for each folder and bucket."""
    folders = version.parts.get("seen", [])
    return spark.read.schema(INDEX).parquet(*folders) if folders else spark.createDataFrame([], INDEX)


def without_seen(records: DataFrame, batch: DataFrame, index_dir: str, batch_id: int) -> DataFrame:
    """``records``, taken from ``batch``, less those that an earlier batch held.

    Only record keys are compared with the index.  The few that it knows are
    then taken out of the records, which need no shuffle of their own for it.
    """
    spark = batch.sparkSession
    before = version_before(spark, index_dir, batch_id)
    if not before.parts:
        return records
    keys = batch.select(*RECORD_KEY, F.bitmap_bucket_number("offset").alias("bucket"))
    first, last = keys.agg(F.min("bucket"), F.max("bucket")).first()
    if first is None:
        return records
    seen = _read(spark, before).where(F.col("bucket").between(first, last))
    again = keys.join(seen, list(BUCKET)).where(has_bit(F.col("bits"), F.bitmap_bit_position("offset")))
    return records.join(again.select(*RECORD_KEY).distinct(), list(RECORD_KEY), "left_anti")


def remember(batch: DataFrame, index_dir: str, batch_id: int) -> None:
    """Add the records of a batch to the index; the last step of handling it."""
    spark = batch.sparkSession
    before = version_before(spark, index_dir, batch_id)
    bits = (batch.groupBy("topic", "partition", F.bitmap_bucket_number("offset").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("offset")).alias("bits")))
    folders = before.parts.get("seen", [])
    if len(folders) >= MOST_FOLDERS:
        bits = _read(spark, before).unionByName(bits).groupBy(*BUCKET).agg(F.bitmap_or_agg("bits").alias("bits"))
        folders = []
    folder = f"{index_dir}/{batch_id}-{uuid.uuid4().hex}"
    bits.sort(*BUCKET).write.option("compression", "zstd").parquet(folder)
    publish(spark, index_dir, Version(batch_id, {"seen": [*folders, folder]}), before)
