"""Sharding documents by a k-d tree over their metadata.

All documents form one node.  A node that must become several shards is split
across its widest dimension at the weighted median (or, for an odd number of
shards, at the fraction that fits), until every leaf is one shard.  Medians
come from two rounds of sums over ranges of values, so that no task and no
driver holds a node's documents.

Documents with equal text move together, as one item with the weight of all.
Only an item so heavy that it would upset the sizes is dealt out as several.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incentives.llm.rows import hash_bucket, read_table, running_total, store

VALUE_BITS, TIE_BITS = 16, 16
"""A coordinate holds a value in its leading bits and a hash of the item below, which splits ties."""
HEAVY = 32
"""Items above this fraction of a shard are dealt out as several."""


def _coordinate(value: Column) -> Column:
    """A value from 0 to 1 with the item's hash behind it."""
    scaled = F.floor(F.greatest(F.least(value, F.lit(1.0)), F.lit(0.0)) * ((1 << VALUE_BITS) - 1)).cast("long")
    return F.shiftleft(scaled, TIE_BITS) + F.pmod(F.xxhash64("item", F.lit(5)), F.lit(1 << TIE_BITS))


def kd_split(items: DataFrame, dimensions: list[str], shards: int) -> DataFrame:
    """Assign ``shard`` (0 to ``shards`` - 1) to items with ``item``, ``weight`` and numeric ``dimensions``.

    Null dimensions count as 0.  Returns ``item`` and ``shard``.
    """
    ends = items.agg(*[F.struct(F.min(d), F.max(d)).alias(d) for d in dimensions]).first()
    spread = {d: (float(ends[d][0] or 0), float(ends[d][1] or 0)) for d in dimensions}
    unit = {d: _coordinate((F.coalesce(F.col(d), F.lit(0)) - lo) / ((hi - lo) or 1.0)) for d, (lo, hi) in spread.items()}
    rows = store(items.select("item", "weight", *[unit[d].alias(d) for d in dimensions]), "kd-items")
    # A node is named by its first shard; ``nodes`` has the number of its shards.
    node, nodes = F.lit(0), {0: shards}
    while any(n > 1 for n in nodes.values()):
        split = [k for k, n in nodes.items() if n > 1]
        placed = rows.withColumn("node", node).where(_of_node({k: 1 for k in split}, F.col("node")).isNotNull())
        widths = {r["node"]: r for r in placed.groupBy("node").agg(
            F.sum("weight").alias("weight"), *[(F.max(d) - F.min(d)).alias(d) for d in dimensions]).collect()}
        widest = {k: max(range(len(dimensions)), key=lambda i: widths[k][dimensions[i]]) if k in widths else 0 for k in split}
        along = lambda of: F.get(F.array(*dimensions), _of_node(widest, of).cast("int"))
        goal = {k: widths[k]["weight"] * (nodes[k] // 2) / nodes[k] if k in widths else 0 for k in split}
        cuts = _weighted_cuts(placed.select("node", "weight", along(F.col("node")).alias("along")), goal)
        half = {k: nodes[k] // 2 for k in split}
        beyond = along(node) >= _of_node({k: cuts.get(k, 0) for k in split}, node)
        following = node + F.when(beyond, _of_node(half, node)).otherwise(0)
        for k, n in half.items():
            nodes[k + n], nodes[k] = nodes[k] - n, n
        rows = store(rows.withColumn("node", following.cast("int")), "kd-items")
        node = F.col("node")
    return rows.select("item", node.cast("int").alias("shard"))


def _of_node(values: dict[int, float], node: Column) -> Column:
    """The value of each row's node, from one literal array; null for other nodes."""
    kind = "double" if any(isinstance(v, float) for v in values.values()) else "long"
    dense = [values.get(k) for k in range(max(values) + 1)]
    return F.get(F.from_json(F.lit(json.dumps(dense)), f"array<{kind}>"), node)


def _weighted_cuts(rows: DataFrame, goal: dict[int, float]) -> dict[int, int]:
    """For each node, the value with as near as possible ``goal`` of the weight below it."""
    low, below, node = {k: 0 for k in goal}, {k: 0 for k in goal}, F.col("node")
    for shift in (TIE_BITS, 0):
        place = F.shiftright(F.col("along") - _of_node(low, node), shift)
        sums = (rows.where((place >= 0) & (place < 1 << VALUE_BITS)).groupBy("node", place.alias("place"))
                .agg(F.sum("weight").alias("weight")))
        upto = F.sum("weight").over(Window.partitionBy("node").orderBy("place"))
        wanted = _of_node({k: float(v - below[k]) for k, v in goal.items()}, node)
        at = F.struct("place", (F.col("upto") - F.col("weight")).alias("before"), "upto")
        found = (sums.withColumn("upto", upto).where(F.col("upto") >= wanted).groupBy("node").agg(F.min(at).alias("at")))
        for r in found.collect():
            k, at = r["node"], r["at"]
            nearer_end = not shift and goal[k] - below[k] - at["before"] > at["upto"] - goal[k] + below[k]
            low[k] += (at["place"] + nearer_end) << shift
            below[k] += at["before"]
    return low


def shard_documents(docs: DataFrame, dimensions: dict[str, Column], shards: int | None = None,
                    target_bytes: int | None = None) -> DataFrame:
    """Put documents (``doc_id``, ``text``) into shards of nearly equal size.

    Give the number of ``shards``, or ``target_bytes`` for the size that none
    should exceed by much.  ``dimensions`` names numeric metadata.  A
    document's size is its text's bytes and one more.  Returns ``doc_id``,
    ``size``, ``text_crc32``, ``shard`` and ``slot``, gapless from 0 in each
    shard.  A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + 1).cast("long")
    rows = store(docs.select("doc_id", size.alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("same"),
                             *[c.alias(n) for n, c in dimensions.items()]), "shard-rows")
    total = rows.agg(F.sum("size")).first()[0] or 0
    shards = shards or max(1, math.ceil(total / target_bytes))
    most = max(total / shards / HEAVY, 1)
    weights = rows.groupBy("same").agg(F.ceil(F.sum("size") / most).alias("parts")).where("parts > 1")
    part = F.pmod(F.xxhash64("doc_id", "same"), F.coalesce("parts", F.lit(1)))
    rows = store(rows.join(weights, "same", "left").withColumn("item", F.xxhash64("same", part)).drop("parts"), "shard-rows")
    items = rows.groupBy("item").agg(F.sum("size").alias("weight"), *[F.min(d).alias(d) for d in dimensions])
    placed = rows.join(kd_split(items, list(dimensions), shards), "item").withColumn("one", F.lit(1))
    placed = placed.withColumn("rank", F.xxhash64("doc_id", "same"))
    return (running_total(placed, ["shard"], hash_bucket(F.col("rank")), ["rank", "doc_id"], "one", "slot")
            .select("doc_id", "size", "text_crc32", "shard", "slot"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, split by length, language and source."""
    name = lambda c: F.pmod(F.crc32(F.coalesce(c, F.lit(""))), F.lit(997)).cast("double")
    dimensions = {"length": F.log2(F.octet_length(F.coalesce("text", F.lit(""))) + 1.0), "language": name("lang"), "origin": name("source")}
    return (shard_documents(read_table(spark, tables_dir, "documents"), dimensions, shards=8)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
