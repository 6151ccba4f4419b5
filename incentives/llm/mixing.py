"""Mixing sources by a curriculum: weights that change while training goes on.

Every source has a schedule, a piecewise linear weight over training time from
0 to 1.  Its integral, against those of the other sources, is the source's
share of all words.  The running integral says how many of its words training
has used by any moment; inverted, it gives each document the moment at which
its turn comes.  Sorting by that position yields the training order.

Within a source, documents stand in a fixed order of hashes; those that hold a
noticeable part of the source come first, so that the last, partial pass ends
at a small document and the words taken come close to the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incentives.llm.rows import SPACES, hash_bucket, read_table, running_total, store

SCHEDULES = (((0.0, 2.5), (1.0, 7.5)), ((0.0, 2.0), (1.0, 2.0)), ((0.0, 1.5), (0.5, 1.0), (1.0, 0.5)))
"""Weights over time: growing with a mean of 5, level at 2, and falling with a mean of 1."""
BUDGET = 1.5
"""Words to take in all, as a multiple of the words there are."""
MOST_PASSES = 2
_NOTICEABLE = 256


def _segments(schedule: Sequence[tuple[float, float]]) -> Column:
    """A schedule as an array of its straight parts, with the share of the integral before each."""
    area = [(t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in zip(schedule, schedule[1:])]
    total, before, parts = sum(area), 0.0, []
    for ((t0, w0), (t1, w1)), a in zip(zip(schedule, schedule[1:]), area):
        values = {"begin": t0, "from": before / total, "rate": w0 / total, "bend": (w1 - w0) / (t1 - t0) / total}
        parts.append(F.struct(*[F.lit(v).alias(k) for k, v in values.items()]))
        before += a
    return F.array(*parts)


def mean_weight(schedule: Sequence[tuple[float, float]]) -> float:
    """The integral of a schedule over its time."""
    return sum((t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]))


def position(segments: Column, share: Column) -> Column:
    """The time at which a schedule has used ``share`` (0 to 1) of its words."""
    part = F.element_at(F.filter(segments, lambda s: s["from"] <= share), -1)
    # Solve rate * x + bend * x^2 / 2 = what is left for x >= 0.
    solve = lambda p: p["begin"] + 2 * (share - p["from"]) / (
        p["rate"] + F.sqrt(F.greatest(p["rate"] * p["rate"] + 2 * p["bend"] * (share - p["from"]), F.lit(0.0))))
    return F.coalesce(F.element_at(F.transform(F.array(part), solve), 1), F.lit(0.0))


def source_targets(sizes: DataFrame, schedules=SCHEDULES, budget: float = BUDGET, most: float = MOST_PASSES) -> DataFrame:
    """Words to take from each source: columns ``source``, ``source_size``, ``schedule`` (its number) and ``target``.

    Sources by code point, null last, take the schedules in turn.  No target
    exceeds ``most`` times its source; what is over goes to the others by
    weight.  The sources that reach their bound are those with the least size
    for their weight, so one sorted pass finds the level at which all fits.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sources.withColumn("schedule", (F.row_number().over(order) - 1) % len(schedules))
    weight = F.element_at(F.array(*[F.lit(float(mean_weight(s))) for s in schedules]), F.col("schedule") + 1)
    sources = sources.withColumn("weight", weight).withColumn("bound", most * F.col("source_size"))
    by_room = Window.orderBy(F.col("bound") / F.col("weight"), F.col("source").asc_nulls_last())
    full = by_room.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((budget * F.sum("source_size").over(everything) - F.coalesce(F.sum("bound").over(full), F.lit(0)))
             / F.sum("weight").over(rest))
    # Up to the first source whose bound lies above the level, all are taken to their bounds.
    found = sources.withColumn("level", level)
    settled = F.min(F.when(F.col("level") * F.col("weight") <= F.col("bound"), F.struct(F.col("bound") / F.col("weight"),
                                                                                       F.col("level").alias("level")))).over(everything)
    return (found.withColumn("level", settled["level"])
            .select("source", "source_size", "schedule",
                    F.least("bound", F.coalesce(F.col("level") * F.col("weight"), F.col("bound"))).cast("double").alias("target")))


def mix(docs: DataFrame, schedules=SCHEDULES, budget: float = BUDGET, most: int = MOST_PASSES) -> DataFrame:
    """How often and when training takes each document (``doc_id``, ``text``, ``source``).

    Returns a row for each document: ``doc_id``, ``tag`` (a hash of the text),
    ``source``, ``size`` in words, ``source_size``, ``target``, ``taken``
    words, and ``positions``, one time from 0 to 1 for each copy taken.  Only
    whole documents are taken.  A text without words, null or empty, has size
    0 and is never taken.
    """
    size = F.regexp_count("text", F.lit(f"[^{SPACES}]+")).cast("long")
    sizes = store(docs.select("doc_id", "source", F.xxhash64("text").alias("tag"), F.coalesce(size, F.lit(0)).alias("size")), "sizes")
    targets = source_targets(sizes, schedules, budget, most).withColumnRenamed("source", "of")
    rows = sizes.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    rows = rows.withColumn("rank", F.xxhash64("doc_id", "tag"))
    large = F.col("size") * _NOTICEABLE > F.col("source_size")
    rows = rows.withColumn("weight", F.when(large, -F.col("size")).otherwise(0))
    bucket = F.when(large, F.lit(-(1 << 20))).otherwise(hash_bucket(F.col("rank")))
    rows = running_total(rows, ["source"], bucket, ["weight", "rank", "doc_id"], "size", "before")
    # A copy is taken if more than half of it lies before the target.
    middle = F.col("before") + F.col("size") / 2
    copies = F.when(F.col("size") > 0, F.greatest(F.ceil((F.col("target") - middle) / F.col("source_size")), F.lit(0))).otherwise(0)
    share = lambda k: F.least((k * F.col("source_size") + middle) / F.col("target"), F.lit(1.0))
    segments = F.element_at(F.array(*[_segments(s) for s in schedules]), F.col("schedule") + 1)
    rows = rows.withColumn("copies", copies.cast("int")).withColumn("segments", segments)
    numbers = F.when(F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1)).otherwise(F.array().cast("array<int>"))
    return rows.select("doc_id", "tag", "source", "size", "source_size", "target",
                       (F.col("copies") * F.col("size")).alias("taken"),
                       F.transform(numbers, lambda k: position(F.col("segments"), share(k))).alias("positions"))


POSITION = "training_position"


def training_order(docs: DataFrame, **settings) -> DataFrame:
    """The documents that :func:`mix` takes, each as often as it is taken, in training order.

    Keeps the columns of ``docs`` and adds ``training_position``, the time from 0 to 1 at which a document's turn comes.
    """
    mixed = (mix(docs, **settings).where("taken > 0").dropDuplicates(["doc_id", "tag"])
             .select(F.col("doc_id").alias("_id"), F.col("tag").alias("_of"), F.explode("positions").alias("_position")))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_of"))
    return docs.join(mixed, same).repartitionByRange("_position").sortWithinPartitions("_position", "_id").select(
        *docs.columns, F.col("_position").alias(POSITION))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of one and a half times all words takes from every document, by first position."""
    return (mix(read_table(spark, tables_dir, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken", "positions").orderBy(F.get("positions", F.lit(0)), "doc_id"))
