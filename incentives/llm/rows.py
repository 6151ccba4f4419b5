"""Reading the text tables, and running totals that no single task holds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incentives.functions.bitmaps import has_bit
from incentives.sources.storage import fresh_dir, table_path

SPACES = "\\x20\\x09-\\x0D"
"""The characters that separate words, as part of a Java character class."""
BUCKET_BITS = 12
COMMON = 1_000
"""Keys with more than this fraction of all rows are common: fewer than so many keys."""
PLACES = 1 << 26
"""Bits that tell which keys are wanted: 8 MB to broadcast, at any size."""


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the session's shared checkpoint folder and read it back.

    Later steps read the files, so a lost executor never recomputes what lies before them.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mark_probable(rows: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """Add the boolean ``_probable``: false only where no row of ``wanted`` has the same ``keys``.

    The keys of ``wanted`` are marked by hash in bitmaps of ``PLACES`` bits in
    all, so a join with it need not shuffle rows that it would not find.
    """
    place = F.pmod(F.xxhash64(*keys), F.lit(PLACES))
    bits = (wanted.groupBy(F.bitmap_bucket_number(place).alias("_bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits")))
    return (rows.join(F.broadcast(bits), F.bitmap_bucket_number(place) == F.col("_bucket"), "left")
            .withColumn("_probable", F.coalesce(has_bit(F.col("_bits"), F.bitmap_bit_position(place)), F.lit(False)))
            .drop("_bucket", "_bits"))


def probable(rows: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """The rows whose ``keys`` are in ``wanted``, and few others."""
    return mark_probable(rows, wanted, keys).where("_probable").drop("_probable")


def join_counted(rows: DataFrame, counts: DataFrame, keys: list[str]) -> DataFrame:
    """Join ``rows`` with ``counts``, a stored table of distinct ``keys`` and the number of their rows, ``places``.

    The few common keys are broadcast, so that no task gets all rows of one.
    Of the rest, only rows that probably have a partner are shuffled.
    """
    total = counts.agg(F.sum("places")).first()[0] or 0
    common = F.broadcast(counts.where(F.col("places") > total / COMMON))
    rest = rows.join(F.broadcast(common.select(*keys)), keys, "left_anti")
    rare = counts.where(F.col("places") <= total / COMMON)
    return rows.join(common, keys).unionByName(probable(rest, rare, keys).join(rare, keys))


def hash_bucket(rank: Column) -> Column:
    """The leading bits of a hash: buckets in the order of the hash itself."""
    return F.shiftright(rank, 64 - BUCKET_BITS)


def running_total(df: DataFrame, groups: Sequence[str], bucket: Column, order: Sequence[str], size: str,
                  name: str) -> DataFrame:
    """Add column ``name``: the sum of ``size`` over the rows before each row of its group.

    Rows stand in order of ``bucket`` and, inside it, of ``order``.  Only a
    bucket's rows meet in one task; buckets are shifted by the sums of those
    before them.  Nulls in ``groups`` form a group.
    """
    rows = df.withColumn("_bucket", bucket)
    inside = Window.partitionBy(*groups, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    keys = [*groups, "_bucket"]
    shifts = (rows.groupBy(*keys).agg(F.sum(size).alias("_sum"))
              .select(*[F.col(k).alias(f"_of_{k}") for k in keys],
                      F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_shift")))
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    return (rows.withColumn("_inside", F.coalesce(F.sum(size).over(inside), F.lit(0)))
            .join(shifts, same)
            .withColumn(name, F.col("_shift") + F.col("_inside"))
            .drop("_inside", "_shift", "_bucket", *[f"_of_{k}" for k in keys]))
