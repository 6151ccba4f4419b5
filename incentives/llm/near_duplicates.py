"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document's set holds its distinct shingles of a few words.  The forest has
several trees; in each, a set's label is a row of short MinHash values, and
sorted labels put similar sets side by side.

1. Equal sets are joined into one, whatever the number of copies.
2. Every tree's labels are sorted.  Where two that stand side by side have a
   common prefix of a few values, their sets are neighbours.  Neighbours, and
   theirs, form a *region* to be searched.
3. A region with few shingles is searched whole.  A larger one is cut up along
   the sorted orders of some trees, each stretch at the smallest depth at
   which it fits: a longer common prefix where sets are many.  That joins most
   of its copies.
4. The search compares full sets, starting from one and moving on to all
   that it links with, so a group of copies needs few comparisons.
5. Links are joined into components.  Where neighbours in a large region are
   in different ones, all but the largest component are compared, in blocks,
   with every part of the neighbours.

Two sets at the similarity wanted share no prefix in any tree with a chance
below 1 in 10,000; sets more alike are missed less often still.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incentives.llm.components import components
from incentives.llm.rows import probable, read_table, store
from incentives.llm.textbytes import SPACE, SubstringHash, mix, slices, tidied

WORDS = 5
PERCENT = 80
TREES = 24
DEPTH = 8
"""Values in a label; each takes a byte."""
FIRST_DEPTH = 5
"""Values that neighbours share at least."""
SEARCHED_TREES = 8
"""Trees by which large regions are cut up; what these leave open is looked for in all."""
REGION_SHINGLES = 1 << 20
"""Regions with at most this many shingles are searched whole, in one task."""

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_FACTORS = np.random.Generator(np.random.PCG64(11)).integers(0, 1 << 31, (2, TREES * DEPTH), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """Hashes of each document's distinct shingles, sorted.

    A-Z count as a-z.  A document with fewer words has one shingle: all its words.
    """
    data = _LOWER[data]
    space = SPACE[data]
    new = np.zeros(len(data) + 1, dtype=bool)
    new[offsets] = True
    starts = np.flatnonzero(~space & (new[:-1] | np.append(True, space[:-1])))
    ends = np.flatnonzero(~space & (new[1:] | np.append(space[1:], True))) + 1
    hashes = SubstringHash(data)(starts, ends)
    bounds = np.searchsorted(starts, offsets)
    joined = hashes[:max(len(hashes) - words + 1, 0)]
    for k in range(1, words):
        joined = mix(joined + np.uint64(k)) + hashes[k:k + len(joined)]
    for first, last in zip(bounds[:-1], bounds[1:]):
        if last - first >= words:
            yield np.unique(joined[first:last - words + 1])
        elif last > first:
            short = hashes[first]
            for k in range(first + 1, last):
                short = mix(hashes[first:first + 1] * np.uint64(0) + short + np.uint64(77))[0] ^ hashes[k]
            yield np.array([short], dtype=np.uint64)
        else:
            yield np.zeros(0, dtype=np.uint64)


def labels(shingles: np.ndarray) -> np.ndarray:
    """One label of ``DEPTH`` bytes for each tree, as 64-bit integers."""
    low = np.full(TREES * DEPTH, 0xFFFFFFFF, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for first in range(0, len(short), 2048):
        values = _FACTORS[0][:, None] * short[None, first:first + 2048]
        values ^= _FACTORS[1][:, None]
        np.minimum(low, values.min(axis=1), out=low)
    values = ((low * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8)
    return values.reshape(TREES, DEPTH).view(">u8").ravel().astype(np.uint64).view(np.int64)


def signature_scan(words: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in slices(batch.column(1)):
                sizes, one, two, forest = [], [], [], []
                for shingles in shingle_sets(data, offsets, words):
                    sizes.append(len(shingles))
                    one.append(int(shingles.sum(dtype=np.uint64)))
                    two.append(int(mix(shingles).sum(dtype=np.uint64)))
                    forest.append(labels(shingles) if len(shingles) else None)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(sizes)), batch.column(2).slice(first, len(sizes)), pa.array(sizes, pa.int64()),
                     pa.array(np.array(one, dtype=np.uint64).view(np.int64)),
                     pa.array(np.array(two, dtype=np.uint64).view(np.int64)), pa.array(forest, pa.list_(pa.int64()))],
                    names=["doc_id", "tag", "n_shingles", "one", "two", "forest"])
    return scan


def search(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Number the components of sets linked by ``percent`` of similarity or more."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, value, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    own = np.split(value, np.cumsum(sizes)[:-1])
    shared = count[value] > 1
    value, owner = value[shared], owner[shared]
    component = np.full(len(sets), -1)
    wanted = np.zeros(len(count), dtype=bool)
    for seed in range(len(sets)):
        if component[seed] >= 0:
            continue
        component[seed] = seed
        queue = [seed]
        while queue:
            at = queue.pop()
            wanted[own[at]] = True
            common = np.bincount(owner[wanted[value]], minlength=len(sets))
            wanted[own[at]] = False
            linked = np.flatnonzero((common > 0) & (component < 0)
                                    & (100 * common >= percent * (sizes + sizes[at] - common)))
            component[linked] = seed
            queue.extend(linked)
            if len(linked):
                left = component[owner] < 0
                value, owner = value[left], owner[left]
    return component


def region_scan(words: int, percent: int):
    """Link the documents of each region; rows arrive sorted by region."""
    def settle(table: pa.Table) -> pa.RecordBatch:
        sets = [s for _, data, offsets in slices(table["text"]) for s in shingle_sets(data, offsets, words)]
        region = np.asarray(table["region"])
        edges = np.flatnonzero(np.append(True, region[1:] != region[:-1]))
        linked = np.concatenate([search(sets[a:b], percent) + a for a, b in zip(edges, np.append(edges[1:], len(sets)))])
        ids = table["doc_id"].combine_chunks()
        return pa.RecordBatch.from_arrays([ids, ids.take(pa.array(linked))], names=["doc_id", "other"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            region = np.asarray(batch.column("region"))
            before = held[-1].column("region")[-1].as_py() if held else region[0]
            edges = np.flatnonzero(region != np.append(before, region[:-1]))
            if len(edges):
                if held or edges[-1]:
                    yield settle(pa.Table.from_batches([*held, batch.slice(0, edges[-1])]))
                held, batch = [], batch.slice(edges[-1])
            held.append(batch)
        if held:
            yield settle(pa.Table.from_batches(held))
    return scan


def common_values(tree: np.ndarray, label: np.ndarray) -> np.ndarray:
    """How many first values each label shares with the one before it; none where a tree begins."""
    changed = label[1:].view(np.uint64) ^ label[:-1].view(np.uint64)
    common = np.where(changed == 0, DEPTH, 0)
    for depth in range(1, DEPTH):
        common[(changed != 0) & (changed >> np.uint64(64 - 8 * depth) == 0)] = depth
    common[tree[1:] != tree[:-1]] = 0
    return np.append(0, common)


def neighbour_scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join each label of a sorted order with the first that its neighbours lead back to.

    Neighbours share ``FIRST_DEPTH`` values.  The first labels of a batch, and the first of those
    that reach its end, are given with themselves, as the order goes on in another batch.
    """
    for batch in batches:
        if not len(batch):
            continue
        new = common_values(np.asarray(batch.column("tree")), np.asarray(batch.column("label"))) < FIRST_DEPTH
        starts = np.flatnonzero(new)
        first = starts[np.cumsum(new) - 1]
        wanted = ~new
        wanted[[0, starts[-1]]] = True
        at = np.flatnonzero(wanted)
        node = batch.column("node")
        yield pa.RecordBatch.from_arrays(
            [node.take(pa.array(at)), node.take(pa.array(first[at])), batch.column("tree").take(pa.array(at)),
             batch.column("label").take(pa.array(at))], names=["node", "first", "tree", "label"])


def depth_scan(limit: int):
    """Cut each batch of a sorted order into regions of up to ``limit`` shingles, named by tree and first set.

    Labels in a region share the fewest values, from ``FIRST_DEPTH`` on, with which they fit.  Equal labels
    that do not fit are cut into parts, and the first of them is in every part.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            common = common_values(np.asarray(batch.column("tree")), np.asarray(batch.column("label")))
            sizes = np.asarray(batch.column("n_shingles"))
            depth = np.full(len(batch), DEPTH)
            for values in range(DEPTH, FIRST_DEPTH - 1, -1):
                new = common < values
                fits = np.add.reduceat(sizes, np.flatnonzero(new)) <= limit
                depth[fits[np.cumsum(new) - 1]] = values
            new = common < depth
            hub = np.flatnonzero(new)[np.cumsum(new) - 1]
            before = np.cumsum(sizes) - sizes
            part = 2 * (before - before[hub]) // limit
            total = np.add.reduceat(sizes, np.flatnonzero(new))[np.cumsum(new) - 1]
            new[1:] |= (total[1:] > limit) & (part[1:] != part[:-1])
            starts = np.flatnonzero(new)
            first = starts[np.cumsum(new) - 1]
            later = starts[hub[starts] != starts]
            at, of = np.append(np.arange(len(batch)), hub[later]), np.append(first, later)
            shared = np.bincount(of, minlength=len(batch))[of] > 1
            node, of = batch.column("node"), pa.array(of[shared])
            yield pa.RecordBatch.from_arrays([node.take(pa.array(at[shared])), node.take(of), batch.column("tree").take(of)],
                                             names=["node", "first", "tree"])
    return scan


def _prefix(depth: int):
    """A label's first values in its tree, as one number."""
    return F.xxhash64("tree", F.shiftright("label", 64 - 8 * depth))


def _sorted(forest: DataFrame) -> DataFrame:
    """Every tree's labels in order, over many tasks; equal labels in another order in each tree."""
    order = ["tree", "label", "_tie"]
    return (forest.withColumn("_tie", F.xxhash64("node", "tree")).repartitionByRange(*order)
            .sortWithinPartitions(*order).drop("_tie"))


def _neighbours(forest: DataFrame, id_type: str) -> DataFrame:
    """Links that join all sets whose labels are neighbours in some tree."""
    found = store(_sorted(forest.select("node", "tree", "label"))
                  .mapInArrow(tidied(neighbour_scan), f"node {id_type}, first {id_type}, tree int, label long"), "neighbours")
    edges = found.where("node = first").select("node", _prefix(FIRST_DEPTH).alias("key"))
    across = edges.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    return (found.where("node != first").select("node", "first")
            .unionByName(edges.join(across, "key").select("node", "first")))


def _regions(sets: DataFrame, limit: int) -> tuple[DataFrame, DataFrame]:
    """The sets to be compared with one another (``node`` and ``region``), and the labels of those in large regions."""
    id_type = sets.schema["node"].dataType.simpleString()
    forest = sets.select("node", "n_shingles", F.posexplode("forest").alias("tree", "label"))
    found = components(_neighbours(forest, id_type))
    sized = store(found.join(sets.select("node", "n_shingles"), "node"), "regions")
    totals = sized.groupBy("component").agg((F.sum("n_shingles") > limit).alias("large"))
    sized = sized.join(totals, "component")
    small = sized.where("not large").select("node", F.xxhash64("component").alias("region"))
    large = store(forest.join(sized.where("large").select("node"), "node", "left_semi"), "large-regions")
    deep = (_sorted(large.where(F.col("tree") < SEARCHED_TREES))
            .mapInArrow(tidied(depth_scan(limit)), f"node {id_type}, first {id_type}, tree int"))
    return small.unionByName(deep.select("node", F.xxhash64("tree", "first").alias("region"))), large


def _open_regions(large: DataFrame, found: DataFrame, limit: int) -> DataFrame:
    """What is still to be compared in large regions, given the components ``found``: ``node`` and ``region``.

    Sets under one key that are not in its largest component are dealt into
    blocks, all sets into parts, and every block meets every part.
    """
    keyed = store(large.select("node", "n_shingles", _prefix(FIRST_DEPTH).alias("key")).join(found, "node", "left")
                  .withColumn("component", F.coalesce("component", "node")), "keyed-sets")
    shares = keyed.groupBy("key", "component").agg(F.sum("n_shingles").alias("size"))
    split = (shares.groupBy("key").agg(F.max(F.struct("size", "component")).alias("main"), F.sum("size").alias("size"))
             .where("size > main.size")
             .select("key", F.col("main.component").alias("main"), F.ceil(2 * F.col("size") / limit).alias("parts"),
                     F.ceil(2 * (F.col("size") - F.col("main.size")) / limit).alias("blocks")))
    sets = (keyed.join(split, "key").withColumn("own", F.pmod(F.xxhash64("node"), "parts"))
            .withColumn("block", F.pmod(F.xxhash64("node", F.lit(1)), "blocks")))
    upto = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    parts = sets.select("node", "key", upto("blocks").alias("block"), F.col("own").alias("part"))
    blocks = (sets.where("component != main").select("node", "key", "block", "own", upto("parts").alias("part"))
              .where("part != own").drop("own"))
    return parts.unionByName(blocks).select("node", F.xxhash64("key", "block", "part").alias("region"))


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT,
                    region_shingles: int = REGION_SHINGLES) -> DataFrame:
    """Group documents (``doc_id``, ``text``) whose shingle sets are ``percent`` alike or more.

    Returns for each row ``doc_id``, ``tag`` (a hash of its text), ``n_shingles``, ``component_id`` (the
    smallest id that its links reach, itself included) and ``kept`` (whether
    that is the row's own id).  Texts without words, null or empty, are linked
    with nothing.  Rows without an id are linked with nothing and kept, with a
    null component.  Rows that share an id are one node of the graph.
    """
    texts = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    signed = store(texts.withColumn("tag", F.xxhash64("text")).mapInArrow(
        tidied(signature_scan(words)), f"doc_id {id_type}, tag long, n_shingles long, one long, two long, forest array<long>"), "signatures")
    sets = store(signed.where("n_shingles > 0 and doc_id is not null").groupBy("one", "two", "n_shingles")
                 .agg(F.min(F.struct("doc_id", "forest")).alias("least"))
                 .select("one", "two", "n_shingles", F.col("least.doc_id").alias("node"), "least.forest"), "sets")
    regions, large = _regions(sets, region_shingles)

    def links(regions: DataFrame) -> DataFrame:
        regions = store(regions, "compared")
        return (probable(texts.withColumnRenamed("doc_id", "node"), regions, ["node"]).join(regions.hint("merge"), "node")
                .select(F.col("node").alias("doc_id"), "text", "region")
                .repartition("region").sortWithinPartitions("region")
                .mapInArrow(tidied(region_scan(words, percent)), f"doc_id {id_type}, other {id_type}").where("doc_id != other"))

    # Copies under one id, and sets of one id, belong together too.
    found = components(links(regions).unionByName(
        signed.join(sets, ["one", "two", "n_shingles"]).groupBy("doc_id")
        .agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
        .select(F.col("low").alias("doc_id"), F.col("high").alias("other"))))
    late = store(links(_open_regions(large, found, region_shingles)), "late-links")
    if not late.isEmpty():
        found = components(late.unionByName(found.select(F.col("node").alias("doc_id"), F.col("component").alias("other"))))
    members = sets.join(found, "node", "left").select("one", "two", F.col("n_shingles").alias("_size"),
                                                      F.coalesce("component", "node").alias("component_id"))
    same = (signed.one == members.one) & (signed.two == members.two) & (F.col("n_shingles") == F.col("_size"))
    out = (signed.drop("forest").join(members, same & F.col("doc_id").isNotNull(), "left")
           .select("doc_id", "tag", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
    return out.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """The documents of ``docs`` less all but one of each group of near duplicates; exact copies of a row go too.

    The row with the smallest id stays.  Ids may repeat or be missing: rows are told apart by id and text.
    """
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = (near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), **settings)
              .select(F.col("doc_id").alias("_of"), "component_id").distinct())
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "_row")
    kept = (rows.select("doc_id", "_row").join(groups, F.col("_row") == F.col("_of")).groupBy("component_id")
            .agg(F.min(order).alias("least")).select(F.col("least._row").alias("_kept")))
    return rows.join(kept, F.col("_row") == F.col("_kept")).dropDuplicates(["_row"]).select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, 85 % alike or more."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), words=3, percent=85).drop("tag")
