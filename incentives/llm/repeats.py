"""Removal of long passages that occur more than once in a corpus.

A byte goes if it lies in a string of ``length`` bytes that also starts
anywhere else, in the same document or another.  Matches never cross
documents, overlaps count, and all strings are judged on the input.

1. *Anchors.*  Each window of ``length`` bytes is filed under the substring
   of half that length with the smallest hash inside it.  Equal windows have
   equal anchors at equal places, so a window can only repeat under its own
   anchor.  Neighbouring windows mostly share an anchor and travel as one
   context: the bytes that they cover.  Where a few words or bytes repeat over
   and over, equal contexts follow one another and are one row with their number.
2. *Whole contexts.*  A context that occurs twice repeats with all its windows.
3. *Borders.*  Different contexts under one anchor are compared by merging
   Burrows-Wheeler transforms.  Every shard of contexts is sorted on its own;
   the transforms are then interleaved and refined symbol by symbol
   (Holt and McMillan 2014), where a symbol is a block of a quarter window,
   ranked among the blocks of all shards.
   After four refinements, intervals of the interleave hold suffixes with a
   common prefix of one window, without sorting the suffixes of all shards.

Passages can also be measured in words.  Then each word is replaced by a hash
of 4 bytes, and the same search runs over those.

Null and empty texts have no bytes and lose none.  Rows with equal id and
text are documents of their own, so each repeats the other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incentives.llm.rows import join_counted, mark_probable, probable, read_table, store
from incentives.llm.textbytes import SubstringHash, slices, tidied, word_bounds

LENGTH = 400
WORDS = 51
SHARD_BYTES = 1 << 18
MERGED_ROWS = 2_000
"""About so many contexts are merged at a time, and on to the end of an anchor."""
MERGED_CONTEXTS = 20_000
"""Anchors with more different contexts than this are compared as counted window hashes, over many tasks."""

_CONTEXTS = "doc_id long, tag int, start int, n int, times int, anchor long, context long"
_RANGES = "doc_id long, tag int, start int, n int"
_CUT = T.StructType([T.StructField("kept", T.BinaryType()), T.StructField("n_removed", T.LongType()),
                     T.StructField("n_spans", T.LongType())])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    upto = np.minimum.accumulate(blocks, axis=1).ravel()
    since = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(since[:len(values) - width + 1], upto[width - 1:len(values)])


def find_contexts(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Contexts of all documents in a slice: row, first window, number of windows, times in a row, anchor hash, context hash."""
    half = length // 2
    hashes = SubstringHash(data)
    grams = hashes(slice(0, len(data) - half + 1), slice(half, len(data) + 1))
    places = np.arange(len(grams), dtype=np.uint64)
    low = np.uint64(0xFFFFFFFF)
    anchors = (sliding_minimum((grams & ~low) | places, length - half + 1) & low).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = row[:len(anchors)] == row[length - 1:length - 1 + len(anchors)]
    first = np.ones(len(anchors), dtype=bool)
    first[1:] = (anchors[1:] != anchors[:-1]) | ~whole[:-1] | (row[1:len(anchors)] != row[:len(anchors) - 1])
    starts = np.flatnonzero(first)
    ends = np.append(starts[1:], len(anchors))
    inside = whole[starts]
    starts, ends = starts[inside], ends[inside]
    # A run of windows ends where the first window would leave the document.
    ends = np.minimum(ends, offsets[row[starts] + 1] - length + 1)
    context = hashes(starts, ends + length - 1)
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (context[1:] != context[:-1]) | (starts[1:] != ends[:-1])
    firsts = np.flatnonzero(new)
    times = np.diff(np.append(firsts, len(new)))
    starts, ends = starts[firsts], ends[firsts]
    return (row[starts], starts - offsets[row[starts]], ends - starts, times, grams[anchors[starts]], context[firsts])


def context_scan(length: int, code: Callable[[pa.Array], pa.Array] | None = None):
    """Find the contexts of texts, or of what ``code`` makes of them."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tags = batch.column(0), batch.column(1)
            for first, data, offsets in slices(code(batch.column(2)) if code else batch.column(2)):
                if len(data) < length:
                    continue
                row, start, n, times, anchor, context = find_contexts(data, offsets, length)
                row = pa.array(row + first)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(row), tags.take(row), pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32)),
                     pa.array(times.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(context.view(np.int64))],
                    names=["doc_id", "tag", "start", "n", "times", "anchor", "context"])
    return scan


def sorted_places(symbols: np.ndarray) -> np.ndarray:
    """Stable order of 32-bit symbols, by halves: numpy sorts 16 bits in linear time."""
    order = np.argsort(symbols.astype(np.uint16), kind="stable")
    high = (symbols >> np.uint32(16)).astype(np.uint16)
    return order[np.argsort(high[order], kind="stable")] if high.any() else order


class Shard:
    """The Burrows-Wheeler transform of a few strings, over blocks of ``block`` bytes.

    A suffix at byte p reads the blocks at p, p + block, and so on; so every
    string holds ``block`` interleaved block strings, each with its own end
    mark.  End marks are smaller than blocks and differ from one another.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, block: int):
        self.block, self.sizes = block, np.diff(offsets)
        # One place more than bytes for each string: its last ``block`` places are end marks.
        self.row = np.repeat(np.arange(len(self.sizes)), self.sizes + 1)
        self.at = np.arange(len(self.row)) - (offsets[:-1] + np.arange(len(self.sizes)))[self.row]
        self.marked = self.at + block > self.sizes[self.row]
        byte = (offsets[self.row] + self.at)[~self.marked]
        self.blocks = SubstringHash(data)(byte, byte + block)

    def sort(self, ranks: np.ndarray) -> None:
        """Sort the suffixes, given the rank of each block among those of all shards."""
        symbol = np.zeros(len(self.row), dtype=np.uint32)
        symbol[~self.marked] = ranks
        marks = np.flatnonzero(self.marked)
        self.marks = len(marks)
        order = np.concatenate([marks, np.flatnonzero(~self.marked)])
        for _ in range(int(self.sizes.max()) // self.block + 1):
            before = order[self.at[order] >= self.block] - self.block
            order = np.concatenate([marks, before[sorted_places(symbol[before])]])
        self.order = order
        self.first = self.at[order] < self.block
        self.transform = symbol[np.where(self.first, 0, order - self.block)]


def merge_shards(shards: list[Shard], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the shards' suffixes by their first ``depth`` symbols.

    Returns the shard of every place in the interleave and the number of its
    interval: places of one interval hold suffixes with a common prefix of
    ``depth`` symbols.  A suffix that ends before has an interval of its own.
    """
    numbers = np.arange(len(shards), dtype=np.uint16)
    marks = np.repeat(numbers, [s.marks for s in shards])
    shard = np.concatenate([marks, np.repeat(numbers, [len(s.order) - s.marks for s in shards])])
    interval = np.zeros(len(shard), dtype=np.int64)
    transform = np.concatenate([s.transform for s in shards])
    first = np.concatenate([s.first for s in shards])
    for _ in range(depth):
        places = np.argsort(shard, kind="stable")
        symbol, ends = np.empty_like(transform), np.empty_like(first)
        symbol[places], ends[places] = transform, first
        kept = np.flatnonzero(~ends)
        kept = kept[sorted_places(symbol[kept])]
        symbol, earlier = symbol[kept], interval[kept]
        new = np.ones(len(kept), dtype=bool)
        new[1:] = (symbol[1:] != symbol[:-1]) | (earlier[1:] != earlier[:-1])
        shard = np.concatenate([marks, shard[kept]])
        interval = np.concatenate([np.arange(len(marks)), len(marks) - 1 + np.cumsum(new)])
    return shard, interval


def repeated_windows(strings: pa.Array, length: int, shard_bytes: int = SHARD_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """String number and byte of every window of ``length`` bytes that starts at two places or more."""
    shards, firsts = [], []
    for first, data, offsets in slices(strings, shard_bytes):
        shards.append(Shard(data, offsets, length // 4))
        firsts.append(first)
    if not shards:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    # Equal blocks have one rank in all shards, and different blocks have different ones.
    _, ranks = np.unique(np.concatenate([s.blocks for s in shards]), return_inverse=True)
    for shard, own in zip(shards, np.split(ranks, np.cumsum([len(s.blocks) for s in shards])[:-1])):
        shard.sort(own)
    shard, interval = merge_shards(shards, 4)
    members = np.bincount(interval)[interval] > 1
    # Places of the interleave, shard by shard, stand in the order of each shard's own suffixes.
    members = members[np.argsort(shard, kind="stable")]
    row = np.concatenate([s.row[s.order] + f for s, f in zip(shards, firsts)])[members]
    return row, np.concatenate([s.at[s.order] for s in shards])[members]


def runs(row: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join neighbouring places of a row: row, first place, number of places."""
    order = np.lexsort((at, row))
    row, at = row[order], at[order]
    first = np.ones(len(row), dtype=bool)
    first[1:] = (row[1:] != row[:-1]) | (at[1:] != at[:-1] + 1)
    starts = np.flatnonzero(first)
    return row[starts], at[starts], np.diff(np.append(starts, len(row)))


def border_scan(length: int):
    """Compare the contexts of each anchor; rows arrive sorted by anchor."""
    def settle(table: pa.Table) -> pa.RecordBatch:
        row, at = repeated_windows(table["bytes"], length)
        wanted = np.asarray(table["alone"])[row]
        row, at, n = runs(row[wanted], at[wanted])
        start = np.asarray(table["start"])[row] + at
        ids, tags = (table[c].combine_chunks().take(pa.array(row)) for c in ("doc_id", "tag"))
        return pa.RecordBatch.from_arrays([ids, tags, pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32))],
                                          names=["doc_id", "tag", "start", "n"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in (b.slice(i, MERGED_ROWS) for b in batches for i in range(0, len(b), MERGED_ROWS)):
            anchor = np.asarray(batch.column("anchor"))
            before = held[-1].column("anchor")[-1].as_py() if held else anchor[0]
            edges = np.flatnonzero(anchor != np.append(before, anchor[:-1]))
            if len(edges):
                yield settle(pa.Table.from_batches([*held, batch.slice(0, edges[-1])]))
                held, batch = [], batch.slice(edges[-1])
            held.append(batch)
        if held:
            yield settle(pa.Table.from_batches(held))
    return scan


def window_scan(length: int):
    """The hash of every window of the contexts given."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in slices(batch.column("bytes")):
                row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets) - length + 1)
                at = np.arange(len(row)) - np.searchsorted(row, row)
                byte = offsets[row] + at
                window = SubstringHash(data)(byte, byte + length).view(np.int64)
                taken = pa.array(row + first)
                start = np.asarray(batch.column("start"))[row + first] + at
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(taken), batch.column("tag").take(taken),
                     pa.array(start.astype(np.int32)), pa.array(window), batch.column("alone").take(taken)],
                    names=["doc_id", "tag", "start", "window", "alone"])
    return scan


def _without(raw: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, int, int]:
    """``raw`` less the bytes between ``starts`` and ``ends``, their number, and the number of cuts."""
    if not len(starts):
        return raw, 0, 0
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.append(True, starts[1:] > ends[:-1])
    starts, ends = starts[new], ends[np.append(np.flatnonzero(new)[1:] - 1, len(ends) - 1)]
    gaps = zip(np.append(0, ends), np.append(starts, len(raw)))
    return b"".join(raw[a:b] for a, b in gaps), int((ends - starts).sum()), len(starts)


def _cut(text: pa.Array, windows: pa.Array, covered) -> pa.StructArray:
    """Cut what ``covered`` says that the windows of a text cover: pairs of a first window and their number, laid end to end."""
    rows = []
    for raw, pairs in zip(text, windows):
        raw = raw.as_py() or b""
        pairs = pairs.values if pairs.is_valid else None
        found = pairs is not None and len(pairs)
        rows.append(_without(raw, *covered(raw, *np.asarray(pairs).reshape(-1, 2).T)) if found else (raw, 0, 0))
    kept, removed, spans = zip(*rows) if rows else ((), (), ())
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.int64()),
                                       pa.array(spans, pa.int64())], names=["kept", "n_removed", "n_spans"])


@F.arrow_udf(_CUT)
def cut_out(text: pa.Array, windows: pa.Array, length: pa.Array) -> pa.Array:
    """Drop the bytes covered by windows of ``length`` bytes."""
    width = length[0].as_py() if len(length) else 0
    return _cut(text, windows, lambda raw, start, n: (start, start + n + width - 1))


@F.arrow_udf(_CUT)
def cut_words_out(text: pa.Array, windows: pa.Array, length: pa.Array) -> pa.Array:
    """Drop the words covered by windows of ``length`` bytes over :func:`word_codes`."""
    words = length[0].as_py() // 4 if len(length) else 0

    def covered(raw: bytes, start: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts, ends = word_bounds(np.frombuffer(raw, dtype=np.uint8), np.array([0, len(raw)]))
        # Windows that begin inside a word's code are no passages.
        first, last = -(-start // 4), (start + n - 1) // 4
        whole = first <= last
        return starts[first[whole]], ends[last[whole] + words - 1]
    return _cut(text, windows, covered)


def word_codes(text: pa.Array) -> pa.Array:
    """Four bytes for every word, equal for equal words."""
    coded = [pa.array([], pa.binary())]
    for _, data, offsets in slices(text):
        starts, ends = word_bounds(data, offsets)
        codes = (SubstringHash(data)(starts, ends) >> np.uint64(32)).astype("<u4")
        places = (4 * np.searchsorted(starts, offsets)).astype(np.int32)
        coded.append(pa.Array.from_buffers(pa.binary(), len(places) - 1, [None, pa.py_buffer(places), pa.py_buffer(codes)]))
    return pa.concat_arrays(coded)


def remove_repeats(docs: DataFrame, length: int = LENGTH, merged_contexts: int = MERGED_CONTEXTS) -> DataFrame:
    """Add to ``docs`` (``doc_id``, ``text``) the struct ``cut``: bytes ``kept``, ``n_removed`` and ``n_spans``.

    ``length`` is a multiple of 4.  Other columns pass through unchanged, but for one called ``cut``.
    """
    if length % 4 or length < 8:
        raise ValueError("length must be a multiple of 4, and 8 or more")
    return _remove(docs, None, cut_out, length, length, merged_contexts)


def remove_repeated_words(docs: DataFrame, words: int = WORDS, merged_contexts: int = MERGED_CONTEXTS) -> DataFrame:
    """Like :func:`remove_repeats`, for passages of ``words`` words or more, however many bytes they take.

    The spaces between words may differ.
    """
    if words < 2:
        raise ValueError("words must be 2 or more")
    # So many words take two bytes each at least, but for the last.
    return _remove(docs, word_codes, cut_words_out, 4 * words, 2 * words - 1, merged_contexts)


def _remove(docs: DataFrame, code: Callable[[pa.Array], pa.Array] | None, cut, length: int, least: int,
            merged_contexts: int) -> DataFrame:
    """Find repeated windows of ``length`` bytes in the texts, or in what ``code`` makes of them, and let ``cut`` take them out.

    Texts of fewer than ``least`` bytes have no such window.
    """
    texts = docs.select("doc_id", F.hash("text").alias("tag"), F.col("text").cast("binary").alias("bytes"))
    # Coding and searching share one Python worker of a task.
    contexts = store(texts.where(F.octet_length("bytes") >= least)
                     .mapInArrow(tidied(context_scan(length, code)), _typed(docs, _CONTEXTS)), "contexts")
    at = ["doc_id", "tag", "start", "n"]
    # Equal contexts are counted as one before anchors are looked at: most anchors stand at one place of the corpus.
    kinds = store(contexts.groupBy("anchor", "context")
                  .agg(F.count("*").alias("places"), F.sum("times").alias("times"), *[F.first(c).alias(c) for c in at]),
                  "context-kinds")
    repeated = store(kinds.where("times > 1").select("anchor", "context", "places"), "repeated-contexts")
    whole = join_counted(contexts, repeated, ["anchor", "context"]).withColumn("n", F.col("n") * F.col("times")).select(*at)
    anchors = store(kinds.groupBy("anchor").agg(F.count("*").alias("places")).where("places > 1"), "mixed-anchors")
    mixed = store(join_counted(kinds.select("anchor", *at, (F.col("times") == 1).alias("alone")), anchors, ["anchor"])
                  .select("anchor", (F.col("places") > merged_contexts).alias("many"), "alone", *at), "mixed-contexts")
    ranges = (whole.unionByName(_merged_borders(_context_bytes(texts, code, mixed.where("not many"), length), length, docs))
              .unionByName(_counted_borders(_context_bytes(texts, code, mixed.where("many"), length), length, docs)))
    lists = store(ranges.groupBy("doc_id", "tag").agg(F.flatten(F.collect_set(F.array("start", "n"))).alias("windows")),
                  "repeated-windows")
    return _cut_listed(docs, lists, cut, length)


def _cut_listed(docs: DataFrame, lists: DataFrame, cut, length: int) -> DataFrame:
    """Let ``cut`` take the windows of ``lists`` out of their texts; the other texts stay where they are."""
    lists = lists.select(F.col("doc_id").alias("_id"), F.col("tag").alias("_tag"), F.col("windows").alias("_windows"))
    raw = F.col("text").cast("binary")
    marked = mark_probable(docs.withColumns({"_id": F.col("doc_id"), "_tag": F.hash("text")}), lists, ["_id", "_tag"])
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.hash("text") == F.col("_tag"))
    listed = (marked.where("_probable").drop("_id", "_tag").join(lists, same, "left")
              .withColumn("cut", cut(raw, "_windows", F.lit(length))).drop("_id", "_tag", "_windows", "_probable"))
    whole = F.struct(F.coalesce(raw, F.lit(b"")).alias("kept"), F.lit(0).cast("long").alias("n_removed"),
                     F.lit(0).cast("long").alias("n_spans"))
    return listed.unionByName(marked.where("not _probable").withColumn("cut", whole).drop("_id", "_tag", "_probable"))


def _typed(docs: DataFrame, schema: str) -> str:
    """The schema with the id type of ``docs``."""
    return schema.replace("doc_id long", f"doc_id {docs.schema['doc_id'].dataType.simpleString()}")


def _context_bytes(texts: DataFrame, code: Callable[[pa.Array], pa.Array] | None, wanted: DataFrame, length: int) -> DataFrame:
    """Fetch the bytes of contexts from their documents, or from what ``code`` makes of them."""
    slim = probable(texts, wanted, ["doc_id", "tag"])
    if code:
        slim = slim.withColumn("bytes", F.arrow_udf(code, T.BinaryType())("bytes"))
    lists = (wanted.groupBy("doc_id", "tag").agg(F.collect_list(F.struct("anchor", "alone", "start", "n")).alias("list"))
             .select(F.col("doc_id").alias("_id"), F.col("tag").alias("_of"), "list"))
    cut = lambda text: F.transform("list", lambda c: F.struct(
        c["anchor"].alias("anchor"), c["alone"].alias("alone"), c["start"].alias("start"), c["n"].alias("n"),
        F.substring(text, c["start"] + 1, c["n"] + length - 1).alias("bytes")))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("tag") == F.col("_of"))
    # Rows with equal id and text give their contexts once.
    return (slim.join(lists, same).select("doc_id", "tag", F.inline(cut(F.col("bytes"))))
            .dropDuplicates(["anchor", "doc_id", "tag", "start"]))


def _merged_borders(contexts: DataFrame, length: int, docs: DataFrame) -> DataFrame:
    return (contexts.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(tidied(border_scan(length)), _typed(docs, _RANGES)))


def _counted_borders(contexts: DataFrame, length: int, docs: DataFrame) -> DataFrame:
    windows = contexts.mapInArrow(
        tidied(window_scan(length)), _typed(docs, "doc_id long, tag int, start int, window long, alone boolean"))
    twice = windows.groupBy("window").agg(F.count("*").alias("places")).where("places > 1").select("window")
    return windows.where("alone").join(twice, "window").select("doc_id", "tag", "start", F.lit(1).alias("n"))


def without_repeats(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``, and ``n_chars``, if there, counted anew.

    Characters that a cut leaves incomplete go too.
    """
    return _with_rest(remove_repeats(_packed(docs), **settings), docs)


def without_repeated_words(docs: DataFrame, **settings) -> DataFrame:
    """Like :func:`without_repeats`, for passages measured in words."""
    return _with_rest(remove_repeated_words(_packed(docs), **settings), docs)


def _packed(docs: DataFrame) -> DataFrame:
    """Id and text, and all other columns in one, where their names cannot clash."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("_others"))


def _with_rest(cut: DataFrame, docs: DataFrame) -> DataFrame:
    rest = F.regexp_replace(F.make_valid_utf8(F.col("cut.kept").cast("string")), "\uFFFD", "")
    changed = F.col("cut.n_removed") > 0
    cut = cut.withColumn("text", F.when(changed, rest).otherwise(F.col("text")))
    columns = {c: F.col("_others")[c] for c in docs.columns} | {"text": F.col("text")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(changed, F.char_length("text").cast(docs.schema["n_chars"].dataType)).otherwise(columns["n_chars"])
    return cut.select(*[c.alias(name) for name, c in columns.items()])


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's size, what repeated passages take from it, and the SHA-256 of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "cut.n_removed",
        "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))
