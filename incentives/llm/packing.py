"""Packing documents into training sequences of fixed length, by sum of squares.

Each piece goes into the open sequence after which the squared counts of open
sequences per remaining gap add up to least.  That keeps gaps of every size
at hand (Csirik et al. 2006).  Longer pieces go first, and a new sequence is
opened only when no gap is wide enough, so that few sequences stay part empty.

Documents in training order are packed in groups of neighbours, and sequences
are numbered by the mean position of their tokens, so training follows that order.

A document longer than a sequence is cut into full ones and a shorter piece,
which comes first.  A null or empty text still has its end mark.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incentives.llm.encoding import Encoder, encoder, tokenizer_file
from incentives.llm.rows import read_table
from incentives.llm.textbytes import tidied

CAPACITY = 1024
GROUP = 50_000
"""Pieces that are packed together; a group leaves a few sequences part empty."""
ORDERED_GROUP = 500
"""The same for pieces in training order; no piece moves further than its group."""


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece, each of 1 to ``capacity`` tokens."""
    # Open sequences by gap.  A full one, with gap 0, is no longer open and never counted.
    count = np.zeros(capacity + 1, dtype=np.int64)
    open_ = defaultdict(list)
    sequence, offset = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    opened = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fits = np.flatnonzero(count[size:])
        if len(fits):
            gap = size + int(fits[np.argmin(count[fits] - count[size + fits])])
            number = open_[gap].pop()
            count[gap] -= 1
        else:
            gap, number = capacity, opened
            opened += 1
        sequence[i], offset[i] = number, capacity - gap
        if gap > size:
            open_[gap - size].append(number)
            count[gap - size] += 1
    return sequence, offset


def piece_scan(definition: str, end: int, capacity: int, remembered: int | None = None):
    """Encode texts, add the end mark and cut what is longer than a sequence.

    With ``remembered``, the encoder keeps that many words and is gone when the partition ends.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition) if remembered is None else Encoder(definition, remembered)
        mark = np.array([end], dtype="<u4").tobytes()
        for batch in batches:
            row, piece, start, ids = [], [], [], []
            size = 0
            for i, text in enumerate(batch.column(1)):
                tokens = encode(text.as_py() or "") + mark
                total = len(tokens) // 4
                cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    row.append(i)
                    piece.append(k)
                    start.append(a)
                    ids.append(tokens[4 * a:4 * b])
                size += len(tokens)
                if size > 1 << 23 or i == len(batch) - 1:
                    yield pa.RecordBatch.from_arrays(
                        [*(c.take(pa.array(row)) for c in (batch.column(0), *batch.columns[2:])), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                         pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                        names=["doc_id", *batch.schema.names[2:], "piece", "start", "length", "ids"])
                    row, piece, start, ids, size = [], [], [], [], 0
    return scan


_PIECES = "piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, definition: str, end: int, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every document (``doc_id``, ``text``).

    ``definition`` is the tokenizer's JSON, ``end`` the id put after each
    document; ``ids`` holds little-endian 32-bit integers.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(piece_scan(definition, end, capacity), f"doc_id {id_type}, {_PIECES}")


def pack_scan(capacity: int, group: int):
    def place(table: pa.Table, first: int) -> tuple[pa.Table, int]:
        sequence, offset = sum_of_squares(np.asarray(table["length"]), capacity)
        if "position" in table.column_names:
            length = np.asarray(table["length"])
            mean = np.bincount(sequence, length * np.asarray(table["position"])) / np.bincount(sequence, length)
            sequence = np.argsort(np.argsort(mean, kind="stable"))[sequence]
        table = table.append_column("sequence_id", pa.array(sequence + first)).append_column("offset", pa.array(offset))
        return table, first + int(sequence.max()) + 1

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows, first = [], 0, TaskContext.get().partitionId() << 40
        for batch in (b.slice(i, group) for b in batches for i in range(0, len(b), group)):
            held.append(batch)
            rows += len(batch)
            if rows >= group:
                table, first = place(pa.Table.from_batches(held), first)
                yield from table.to_batches()
                held, rows = [], 0
        if rows:
            yield from place(pa.Table.from_batches(held), first)[0].to_batches()
    return scan


def pack(pieces: DataFrame, capacity: int = CAPACITY, group: int = GROUP) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length``; other columns stay.

    Every partition packs its own pieces, so nothing is shuffled.
    """
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    return pieces.mapInArrow(pack_scan(capacity, group), schema)


def pack_in_order(docs: DataFrame, definition: str, end: int, place: str, capacity: int = CAPACITY, group: int = ORDERED_GROUP,
                  remembered: int = 100_000) -> DataFrame:
    """Encode and pack documents with their position in column ``place``, in whatever order their rows arrive.

    Ascending ``sequence_id`` is the training order.
    """
    ordered = (docs.select("doc_id", "text", F.col(place).cast("double").alias("position"))
               .repartitionByRange("position").sortWithinPartitions("position", "doc_id"))
    pieces, packed = piece_scan(definition, end, capacity, remembered), pack_scan(capacity, group)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    # One Python worker of a task does both, so ids pass between them in memory.
    return ordered.mapInArrow(tidied(lambda batches: packed(pieces(batches))),
                              f"doc_id {id_type}, position double, {_PIECES}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in training sequences of 1,024 tokens, with a checksum of its ids."""
    docs = read_table(spark, tables_dir, "documents")
    pieces = token_pieces(docs, tokenizer_file("byte_bpe_50k.json", tokenizer_dir), end=2)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
