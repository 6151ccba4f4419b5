"""Token ids in a compact store: blocks of ids as compressed byte planes.

A block is a fixed number of ids.  Its first bytes are laid together, then
its second bytes, and so on, and each such plane is compressed by itself:
high bytes of ids hardly vary and shrink to almost nothing.

``write_tokens`` makes two Parquet tables in a folder:

* ``chunks``: whole documents in ascending id order, with their ids and sizes
  and the ``planes`` of their blocks, four to a block, lowest byte first.
* ``index``: for each chunk, the ids of all chunks before it (``start``), its
  number of ids and its first and last document, to find a document or a
  position without opening other chunks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incentives.llm.encoding import encoder, tokenizer_file
from incentives.llm.rows import read_table
from incentives.sources.storage import fresh_dir

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 18
"""A chunk ends with the document that brings it to this many ids."""


def to_planes(ids: bytes, block: int = BLOCK_IDS) -> list[bytes]:
    """Compress little-endian 32-bit ids: four byte planes for every ``block`` ids."""
    compress = zstandard.ZstdCompressor(level=3).compress
    cells = np.frombuffer(ids, dtype=np.uint8).reshape(-1, 4)
    return [compress(np.ascontiguousarray(cells[i:i + block, k]).tobytes())
            for i in range(0, len(cells), block) for k in range(4)]


def from_planes(planes: list[bytes]) -> bytes:
    """The ids that :func:`to_planes` was given."""
    restore = zstandard.ZstdDecompressor().decompress
    blocks = []
    for i in range(0, len(planes), 4):
        rows = [np.frombuffer(restore(p), dtype=np.uint8) for p in planes[i:i + 4]]
        blocks.append(np.stack(rows, axis=1).tobytes())
    return b"".join(blocks)


def chunk_scan(definition: str, end: int, chunk_ids: int, block: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, mark = encoder(definition), np.array([end], dtype="<u4").tobytes()
        shard, chunk = TaskContext.get().partitionId(), 0
        docs, sizes, ids, total = [], [], [], 0

        def close() -> pa.RecordBatch:
            values = [[shard], [chunk], [total], [docs], [sizes], [to_planes(b"".join(ids), block)]]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(batch.schema.field(0).type), pa.list_(pa.int64()),
                     pa.list_(pa.binary())]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)],
                                              names=["shard", "chunk", "n_ids", "doc_ids", "sizes", "planes"])

        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                tokens = encode(text.as_py() or "") + mark
                docs.append(doc.as_py())
                sizes.append(len(tokens) // 4)
                ids.append(tokens)
                total += sizes[-1]
                if total >= chunk_ids:
                    yield close()
                    docs, sizes, ids, total, chunk = [], [], [], 0, chunk + 1
        if docs:
            yield close()
    return scan


def write_tokens(docs: DataFrame, folder: str, definition: str, end: int, chunk_ids: int = CHUNK_IDS,
                 block: int = BLOCK_IDS) -> None:
    """Encode documents (``doc_id``, ``text``) and write their ids to a new ``folder``.

    ``definition`` is the tokenizer's JSON; id ``end`` follows each document.
    A null text is empty.  Documents stand in ascending id order, nulls first;
    rows with one id stand in the order of their texts' hashes.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInArrow(chunk_scan(definition, end, chunk_ids, block),
                 f"shard int, chunk int, n_ids long, doc_ids array<{id_type}>, sizes array<long>, planes array<binary>")
     .write.option("compression", "uncompressed").parquet(f"{folder}/chunks"))
    chunks = docs.sparkSession.read.parquet(f"{folder}/chunks").select(
        "shard", "chunk", "n_ids", F.element_at("doc_ids", 1).alias("first_doc"), F.element_at("doc_ids", -1).alias("last_doc"))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    total = lambda w: F.coalesce(F.sum("n_ids").over(before(w)), F.lit(0))
    # Only one row for each shard meets in one task.
    shards = (chunks.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
              .select("shard", total(Window.orderBy("shard")).alias("base")))
    (chunks.withColumn("inside", total(Window.partitionBy("shard").orderBy("chunk"))).join(shards, "shard")
     .select("shard", "chunk", (F.col("base") + F.col("inside")).alias("start"), "n_ids", "first_doc", "last_doc")
     .write.parquet(f"{folder}/index"))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            shard, chunk, docs, sizes, planes = (batch.column(c)[row] for c in ("shard", "chunk", "doc_ids", "sizes", "planes"))
            sizes = np.asarray(sizes.values)
            ends = np.cumsum(sizes)
            ids = from_planes(planes.as_py())
            n = len(sizes)
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard.as_py()] * n, pa.int32()), pa.array([chunk.as_py()] * n, pa.int32()), docs.values,
                 pa.array(ends - sizes), pa.array(sizes),
                 pa.array([ids[4 * (e - s):4 * e] for s, e in zip(sizes.tolist(), ends.tolist())], pa.binary())],
                names=["shard", "chunk", "doc_id", "inside", "n_tokens", "ids"])


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a store: ``shard``, ``chunk``, ``doc_id``, place ``inside`` its chunk, ``n_tokens``, ``ids``."""
    chunks = spark.read.parquet(f"{folder}/chunks").select("shard", "chunk", "doc_ids", "sizes", "planes")
    id_type = chunks.schema["doc_ids"].dataType.elementType.simpleString()
    return chunks.mapInArrow(_documents, f"shard int, chunk int, doc_id {id_type}, inside long, n_tokens long, ids binary")


def stored_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of all documents to a token store and read back each one's place, size and checksum."""
    folder = fresh_dir(spark, "tokens")
    write_tokens(read_table(spark, tables_dir, "documents"), folder, tokenizer_file("word_bpe_49k.json", tokenizer_dir), end=2)
    found = read_tokens(spark, folder).select("shard", "chunk", "doc_id", "inside", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    return (found.join(spark.read.parquet(f"{folder}/index"), ["shard", "chunk"])
            .select("doc_id", (F.col("start") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"))
