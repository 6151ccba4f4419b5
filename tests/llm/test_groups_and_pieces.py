"""Clusters, spelling variants and SentencePiece ids against brute force, on made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from incentives.llm.centroids import cluster_vectors
from incentives.llm.pieces import PieceEncoder, encode_pieces, model_file
from incentives.llm.spelling import spelling_variants, vocabulary


def clusters_by_hand(points, clusters, rounds):
    start = sorted(points, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    centroids = [points[i] for i in start[:clusters]]
    nearest = lambda p: min((sum((a - b) ** 2 for a, b in zip(p, c)), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        found = [(nearest(p)[1], p) for p in points.values()]
        centroids = [[sum(x) // len(own) for x in zip(*own)] if (own := [p for k, p in found if k == c]) else centroids[c]
                     for c in range(len(centroids))]
    return {i: nearest(p) for i, p in points.items()}, centroids


@pytest.mark.parametrize("clusters,rounds", [(5, 1), (5, 10), (60, 2)])
def test_clusters_match_brute_force(spark, clusters, rounds):
    rng = random.Random(clusters)
    vectors = {i: [rng.gauss(i % 4, 0.3) for _ in range(3)] for i in range(50)}
    vectors[50] = vectors[7]
    odd = [(60, None), (61, [1.0, 2.0]), (62, [1.0, None, 2.0]), (63, [math.nan, 1.0, 1.0]), (64, [1.0, -math.inf, 1.0]), (65, [])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    table = table.withColumns({"point": F.lit("taken"), "cluster": F.lit(-1)}).repartition(3)
    found, centroids = cluster_vectors(table, clusters, rounds, dimensions=3)
    want, moved = clusters_by_hand({i: [math.floor(x * 1024) for x in v] for i, v in vectors.items()}, clusters, rounds)
    assert centroids == moved
    assert {r.vec_id: (r.distance, r.cluster) for r in found.collect()} == want


def test_no_vectors_have_no_clusters(spark):
    found, centroids = cluster_vectors(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>"))
    assert centroids == [] and found.collect() == []
    assert found.columns == ["vec_id", "cluster", "distance"]


def near(a, b):
    """Whether one inserted, deleted or replaced letter makes ``b`` of ``a``."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]


@pytest.mark.parametrize("filter_words", [4_000_000, 40])
def test_variants_match_brute_force(spark, filter_words):
    rng = random.Random(5)
    stems = ["".join(rng.choice("abé") for _ in range(rng.choice([1, 4, 7, 8]))) for _ in range(40)]
    words = {w: rng.choice([1, 2, 5, 30, 400, 9000]) for s in stems for w in (s, s + "a", s[1:] + "b", s[:2] + "a" + s[3:]) if w}
    words |= {"x" * 3_000: 2, "x" * 2_999 + "y": 20, "x" * 2_999: 300}
    table = spark.createDataFrame(list(words.items()), "word string, n long").repartition(4)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(table, filter_words=filter_words).collect()}
    others = {w: [v for v in words if near(w, v)] for w in words}
    form = {w: best for w, o in others.items() if o and words[best := min(o, key=lambda v: (-words[v], v))] >= 10 * words[w]}

    def root(word):
        return root(form[word]) if word in form else word

    assert any(root(f) != f for f in form.values())
    assert got == {w: (form.get(w), root(w), n, len(others[w]), words.get(form.get(w))) for w, n in words.items()}


def test_vocabulary_counts_whole_texts(spark):
    texts = ["Éclair éclair; THE the_the", None, "", "1", "the " * 50_000, "ÿÀ×÷"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("word", F.lit(1)).withColumn("n", F.lit("x"))
    got = {r.word: r.n for r in vocabulary(docs, letters=2, least=1).collect()}
    assert got == {"Éclair": 1, "éclair": 1, "the": 50_003, "ÿÀ×÷": 1}
    assert spelling_variants(vocabulary(docs.limit(0))).collect() == []


ENCODER = PieceEncoder(model_file("piece_bpe_32k.model"))


@settings(max_examples=500, deadline=None)
@given(st.text(alphabet=st.sampled_from("aehinorst  ▁.,'\n\t<s>0x日é́\x00😀"), max_size=60))
def test_piece_ids_are_those_of_the_library(text):
    ids = ENCODER.library.encode(text)
    assert ENCODER.encode([text]) == [ids]
    assert ENCODER.decode(ids) == ENCODER.library.decode(ids)


def test_words_encoded_together_are_those_encoded_alone():
    texts = ["strengthening the 漢字 of naïveté", "x" * 48 + " " + "x" * 49, "", "aaaa aaa aa a", "ﬁne ½ ﬁne"]
    texts += [text[i:] for text in texts for i in range(len(text))]
    assert ENCODER.encode(texts) == [ENCODER.encode([text])[0] for text in texts] == ENCODER.library.encode(texts)
    word = "▁unstrengthenings"
    assert [ENCODER.library.id_to_piece(i) for i in ENCODER.encode([word[1:]])[0]] == ENCODER.merged(word)


def test_documents_are_encoded_whole(spark):
    texts = ["", None, " ", "ab" * 60_000, "some words " * 30_000, "a\nb", "a\nb"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({"ids": F.lit(1), "agrees": F.lit("?")})
    rows = {r.doc_id: r for r in encode_pieces(docs, model_file("piece_bpe_32k.model")).collect()}
    assert len(rows) == len(texts) and all(r.agrees for r in rows.values())
    for i, text in enumerate(texts):
        assert rows[i].ids == ENCODER.library.encode(text or "") and rows[i].decoded == (text or "")
