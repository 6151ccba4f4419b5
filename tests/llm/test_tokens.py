"""Encoding, token storage and packing: exact round trips on made-up texts."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from incentives.llm.encoding import encoder, tokenizer_file
from incentives.llm.packing import pack, sum_of_squares, token_pieces
from incentives.llm.token_store import from_planes, read_tokens, to_planes, write_tokens

TEXTS = ["", " ", "  a  b ", "a\n b", "I'm  don't 's", "ΑΣ ΑΣ.", "a\x1cb c", "é e\u0301 É.", "12 345 6a7b", "<|endoftext|> x", None, "word " * 400]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_remembered_words_give_the_ids_of_whole_texts(name):
    encode = encoder(tokenizer_file(name))

    @settings(max_examples=300, deadline=None)
    @given(st.text(alphabet=st.sampled_from("aAbzéÀß .,'\n\t\u00a09!İσΣ\u0301"), max_size=30))
    def same(text):
        assert encode(text) == encode.whole(text)

    same()
    assert all(encode(t) == encode.whole(t) for t in TEXTS if t is not None)


@given(st.lists(st.integers(0, 2**32 - 1), max_size=50), st.integers(1, 20))
def test_planes_restore_ids(ids, block):
    packed = np.array(ids, dtype="<u4").tobytes()
    assert from_planes(to_planes(packed, block)) == packed


def test_store_round_trip_in_order(spark, tmp_path):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(3, "again"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    definition, folder = tokenizer_file("word_bpe_49k.json"), str(tmp_path / "store")
    write_tokens(docs, folder, definition, end=2, chunk_ids=50, block=16)
    index = {(r.shard, r.chunk): r.start for r in spark.read.parquet(folder + "/index").collect()}
    found = sorted((index[r.shard, r.chunk] + r.inside, r.doc_id, bytes(r.ids)) for r in read_tokens(spark, folder).collect())
    encode = encoder(definition)
    assert sorted(f[2] for f in found) == sorted(encode.whole(t or "") + b"\2\0\0\0" for _, t in rows)
    assert [f[1] for f in found] == [None, *sorted(i for i, _ in rows if i is not None)]
    assert [f[0] for f in found] == [sum(len(f[2]) // 4 for f in found[:k]) for k in range(len(found))]


@given(st.lists(st.integers(1, 64), min_size=1, max_size=200))
def test_sequences_are_gapless_and_few(lengths):
    lengths = np.array(lengths)
    sequence, offset = sum_of_squares(lengths, 64)
    for s in set(sequence):
        inside = sorted((o, n) for o, n, q in zip(offset, lengths, sequence) if q == s)
        assert [o for o, _ in inside] == [sum(n for _, n in inside[:k]) for k in range(len(inside))]
        assert sum(n for _, n in inside) <= 64
    # No two sequences fit into one.
    fill = np.sort(np.bincount(sequence, weights=lengths))
    assert len(fill) < 2 or fill[0] + fill[1] > 64


def test_long_documents_are_cut_with_the_short_piece_first(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = pack(token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), end=2, capacity=64), capacity=64, group=5).collect()
    encode = encoder(tokenizer_file("byte_bpe_50k.json"))
    for i, text in enumerate(TEXTS):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert b"".join(bytes(r.ids) for r in pieces) == encode.whole(text or "") + b"\2\0\0\0"
        assert [r.length for r in pieces[1:]] == [64] * (len(pieces) - 1)


def test_sequences_of_the_pipeline_follow_the_training_order(spark):
    texts = [(i, f"text {i} " * (40 + i % 90), f"s{i % 3}") for i in range(1_200)]
    mixed = corpus_pipeline.mix_sources(spark, spark.createDataFrame(texts, "doc_id long, text string, source string"), "")
    rows = corpus_pipeline.pack_sequences(spark, mixed.orderBy(F.rand(1)), "").select("sequence_id", "length", "position").collect()
    sequences = {}
    for place, row in enumerate(sorted(rows, key=lambda r: r.position)):
        sequences.setdefault(row.sequence_id, []).append(place)
    assert max(max(places) - min(places) for places in sequences.values()) < 1_000 < len(rows)
    middle = [sum(sequences[k]) / len(sequences[k]) for k in sorted(sequences)]
    assert np.corrcoef(middle, range(len(middle)))[0, 1] > 0.95
