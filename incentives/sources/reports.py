"""Dated report folders and keyed tables.

Reports are CSV with a header, one folder per day (``report_date=YYYY-MM-DD``);
``Date`` stays inside the files too.  Writes use dynamic partition
overwrite: a rerun replaces exactly the days it writes and leaves every other
day's files untouched, so a retried batch or a restated day is idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incentives.schema import REPORT
from incentives.sources.storage import exists, fresh_dir, materialize

PARTITION = "report_date"

# Keep text exactly: no trimming, every field quoted, quotes doubled.  The
# null marker is a lone comma, which no key can be (keys come from a comma
# split), so empty text reads back as empty text, not as null.
_CSV = {
    "nullValue": ",",
    "header": "true",
    "quoteAll": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
}


def write_daily_report(report: DataFrame, path: str) -> None:
    """Write report rows to one CSV folder per ``Date``, replacing only those days.

    Rows are rebalanced by day first: each day is written by few tasks
    instead of every task writing a file into every day, and adaptive
    execution splits a very large day over several tasks.
    """
    (report.withColumn(PARTITION, F.col("Date"))
     .hint("rebalance", PARTITION)
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .options(**_CSV)
     .partitionBy(PARTITION)
     .csv(path))


def clear_days(spark: SparkSession, path: str, days: Sequence[date], schema: T.StructType = REPORT) -> None:
    """Leave the report of ``days`` without rows: each day's folder is overwritten with an empty file."""
    for day in days:
        folder = f"{path}/{PARTITION}={day.isoformat()}"
        if exists(spark, folder):
            spark.createDataFrame([], schema).coalesce(1).write.mode("overwrite").options(**_CSV).csv(folder)


def read_daily_report(spark: SparkSession, path: str, schema: T.StructType = REPORT) -> DataFrame:
    """Stored report rows with their declared types (the folder's day is
    only used for pruning); no rows when nothing has been written yet."""
    full = T.StructType(list(schema.fields) + [T.StructField(PARTITION, T.DateType())])
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(full).options(**_CSV).csv(path).select(*schema.fieldNames())


def read_parquet_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet output with its declared columns; no rows when nothing has been written yet."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_partitioned_table(df: DataFrame, path: str, day: str = "Date") -> None:
    """Write Parquet partitioned by ``day``, replacing only the days written
    (rebalanced by day, like :func:`write_daily_report`)."""
    (df.withColumn(PARTITION, F.col(day))
     .hint("rebalance", PARTITION)
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(PARTITION)
     .parquet(path))


def read_partitioned_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A day-partitioned table with its declared columns; no rows when nothing has been written yet."""
    full = T.StructType(list(schema.fields) + [T.StructField(PARTITION, T.DateType())])
    return read_parquet_or_empty(spark, path, full).select(*schema.fieldNames())


def merge_into(spark: SparkSession, updates: DataFrame, path: str, schema: T.StructType,
               keys: Sequence[str], day: str = "Date") -> None:
    """Upsert ``updates`` into the day-partitioned table at ``path``.

    A key already present takes the new values, a new key is inserted, and
    rows of days not in ``updates`` are not touched.  Only the touched days
    are rewritten: their merged rows are staged first (the table cannot be
    read and overwritten by one job), then swapped in with dynamic overwrite.
    """
    updates = materialize(updates.select(*schema.fieldNames()))
    if exists(spark, path):
        # Joined on the partition column, the touched days prune the table's folders at run time.
        days = updates.select(F.col(day).alias(PARTITION)).distinct()
        full = T.StructType(list(schema.fields) + [T.StructField(PARTITION, T.DateType())])
        touched = (spark.read.schema(full).parquet(path)
                   .join(days, PARTITION, "left_semi").select(*schema.fieldNames()))
        merged = touched.join(updates.select(*keys), list(keys), "left_anti").unionByName(updates)
    else:
        merged = updates
    stage = fresh_dir(spark, "merge-stage")
    merged.write.parquet(stage)
    write_partitioned_table(spark.read.schema(schema).parquet(stage), path, day)
