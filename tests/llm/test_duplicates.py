"""Repeated passages and near duplicates against brute force, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from incentives.llm.components import components
from incentives.llm.near_duplicates import depth_scan, drop_near_duplicates, near_duplicates
from incentives.llm.repeats import find_contexts, remove_repeated_words, remove_repeats, without_repeats

DOCS = "doc_id long, text string, lang string, source string, n_chars int"


def table(spark, texts, first=0):
    return spark.createDataFrame([(i + first, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], DOCS).repartition(3)


def cut_by_hand(texts, length):
    count = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if count[t[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        runs = len(re.findall(b"\1+", bytes(gone)))
        yield bytes(b for b, g in zip(t, gone) if not g), sum(gone), runs


@pytest.mark.parametrize("length,merged", [(16, 20_000), (40, 20_000), (40, 1)])
def test_repeated_passages_match_brute_force(spark, length, merged):
    rng = random.Random(length + merged)
    base = ["".join(rng.choice("abcdé ") for _ in range(rng.choice([3, 60, 300, 900]))) for _ in range(40)]
    texts = base + [rng.choice(base)[:rng.randrange(200)] + rng.choice(base)[rng.randrange(100):] for _ in range(40)]
    texts += ["ab" * 100, "a" * length, "", base[0], base[0]]
    got = {r.doc_id: tuple(r.cut) for r in remove_repeats(table(spark, [*texts, None]), length, merged).collect()}
    assert [got[i] for i in range(len(texts))] == list(cut_by_hand([t.encode() for t in texts], length))
    assert got[len(texts)] == (b"", 0, 0)


def test_words_repeated_over_and_over_take_few_rows(spark):
    text = b"start " + b"la di " * 2000 + b"end"
    _, _, n, times, _, _ = find_contexts(np.frombuffer(text, dtype=np.uint8), np.array([0, len(text)]), 40)
    assert len(n) < 20
    assert (n * times).sum() == len(text) - 39
    # One text has the words often enough to repeat itself, others only as parts of passages that occur once or twice.
    texts = ["start " + "la di " * 60 + "end", "other " + "la di " * 7 + "words", "so " + "do re " * 50, "x" * 300, "y" * 41, "z" * 40]
    got = {r.doc_id: tuple(r.cut) for r in remove_repeats(table(spark, texts), 40).collect()}
    assert [got[i] for i in range(len(texts))] == list(cut_by_hand([t.encode() for t in texts], 40))


def test_cut_texts_keep_columns_and_whole_characters(spark):
    shared = "é" * 250
    rows = without_repeats(table(spark, ["one " + shared, shared + " two", "clean"])).orderBy("doc_id").collect()
    assert [(r.text, r.n_chars) for r in rows] == [("one ", 4), (" two", 4), ("clean", 5)]


def test_texts_without_repeats_are_not_shuffled(spark):
    shared = "".join(random.Random(2).choice("abcdef ") for _ in range(60))
    docs = table(spark, [f"{i} {shared}" if i < 4 else f"clean {i}" for i in range(40)]).withColumn("part", F.spark_partition_id())
    rows = remove_repeats(docs, 40).withColumn("now", F.spark_partition_id()).collect()
    assert sum(r.cut.n_removed > 0 for r in rows) == 4
    clean = {(r.part, r.now) for r in rows if not r.cut.n_removed}
    assert len(clean) == len({now for _, now in clean}) == 3


def test_pipeline_cuts_passages_of_more_than_fifty_words(spark):
    rng = random.Random(5)
    words = lambda n: " ".join(f"{rng.randrange(1296):x}" for _ in range(n))
    long, short, other = words(51), words(50), words(50)
    own = [words(70) for _ in range(5)]
    texts = [f"{own[0]} {long} end", f"{long} {own[1]}", f"{own[2]} {short} {other}", f"{short} {own[3]}", f"{other} {own[4]}"]
    docs = corpus_pipeline.cut_repeated_passages(spark, table(spark, texts), "")
    assert [r.text for r in docs.orderBy("doc_id").collect()] == [f"{own[0]}  end", f" {own[1]}", *texts[2:]]


def test_repeated_words_match_brute_force(spark):
    rng = random.Random(3)
    base = [[rng.choice(["a", "bé", "ccc", "中"]) for _ in range(rng.choice([3, 30, 90]))] for _ in range(30)]
    lists = base + [rng.choice(base)[:rng.randrange(40)] + rng.choice(base)[rng.randrange(20):] for _ in range(20)]
    count = Counter(tuple(t[i:i + 9]) for t in lists for i in range(len(t) - 8))
    kept = []
    for t in lists:
        gone = {i + k for i in range(len(t) - 8) if count[tuple(t[i:i + 9])] > 1 for k in range(9)}
        kept.append([w for i, w in enumerate(t) if i not in gone])
    rows = remove_repeated_words(table(spark, [rng.choice([" ", "\n "]).join(t) for t in lists]), 9).orderBy("doc_id").collect()
    assert [r.cut.kept.decode().split() for r in rows] == kept


def shingles(text, words):
    found = re.findall("[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(found[i:i + words]) for i in range(max(len(found) - words + 1, 1))} if found else set()


@pytest.mark.parametrize("words,percent,region", [(3, 85, 1 << 20), (5, 80, 1 << 20), (3, 85, 300)])
def test_near_duplicates_match_brute_force(spark, words, percent, region):
    rng = random.Random(words)
    texts = []
    for _ in range(12):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([2, 40, 200]))]
        for edits in (0, 0, 1, 2, 9):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
    texts += ["", " \t", None, "One Two", "one two"]
    sets = [shingles(t, words) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    rows = near_duplicates(table(spark, texts), words, percent, region).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id, r.kept) for r in rows] == [
        (len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group))]


def test_pairs_that_link_only_with_each_other_in_a_large_group(spark):
    rng = random.Random(2)
    edits = []
    while len(edits) < 120:
        places = rng.sample(range(0, 600, 5), 14)
        pair = [set(places[:10]), set(places[4:])]
        if all(len(a & b) < 4 for a in pair for b in edits):
            edits += pair
    texts = [" ".join(f"own{i}" if k in e else f"w{k}" for k in range(600)) for i, e in enumerate(edits)]
    sets = [shingles(t, 3) for t in texts]
    linked = [(b, a) for a in range(120) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    assert linked == [(i, i + 1) for i in range(0, 120, 2)]
    rows = near_duplicates(table(spark, texts), 3, 85, 2_000).collect()
    assert sum(r.component_id == r.doc_id // 2 * 2 for r in rows) == 120


def test_large_regions_miss_no_more_pairs_than_small_ones(spark):
    texts = []
    for i in range(500):
        copy = [f"w{i}_{k}" for k in range(205)]
        texts.append(" ".join(copy))
        for k in (1, 40, 80, 120, 160):
            copy[k] = "new"
        texts.append(" ".join(copy))
    a, b = (shingles(t, 5) for t in texts[:2])
    assert 80 <= 100 * len(a & b) / len(a | b) < 81
    rows = near_duplicates(table(spark, texts), 5, 80, 100).collect()
    assert sum(r.kept for r in rows) == 500


def test_one_of_each_group_stays_with_repeated_and_missing_ids(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = table(spark, [text, text + " more", "other text here"]).unionByName(table(spark, [text]))
    docs = docs.unionByName(spark.createDataFrame([(None, "no id", None, None, None)], DOCS))
    assert sorted((r.doc_id is None, r.text) for r in drop_near_duplicates(docs).collect()) == [
        (False, "other text here"), (False, text), (True, "no id")]
    assert drop_near_duplicates(docs.where("false")).count() == 0


def test_near_copies_with_one_id_or_none_leave_one_row(spark):
    one, two = (" ".join(f"{c}{i}" for i in range(50)) for c in "ab")
    rows = [(7, one), (7, one + " more"), (7, "something else"), (None, two), (None, two + " more"), (None, one + " end")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text[:2]) for r in kept) == [(0, "b0"), (7, "a0"), (7, "so")]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (5, 5)], "a long, b long")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100}


def test_every_stage_keeps_columns_whose_names_it_uses(spark):
    # Made-up columns that bear names from inside the stages.
    names = ["position", "cut", "tag", "size", "ids", "node", "bytes", "row", "target", "parts"]
    texts = [f"word{i} " * (5 + i % 7) + f"end{i}" for i in range(60)] * 2
    docs = table(spark, texts).withColumns({n: F.concat(F.lit(n), "doc_id") for n in names})
    for stage in (corpus_pipeline.drop_near_copies, corpus_pipeline.cut_repeated_passages, corpus_pipeline.mix_sources):
        docs = stage(spark, docs, "")
        rows = docs.collect()
        assert rows and all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names)
    assert corpus_pipeline.pack_sequences(spark, docs, "").count() == len(rows)


def test_large_regions_are_cut_at_the_smallest_depth_that_fits():
    labels = [0x0101010101000000, 0x0101010101000001, 0x0202020202010000, 0x0202020202020000, 0x0202020202020001, *[0x0303030303030303] * 4]
    batch = pa.RecordBatch.from_pydict({"node": list(range(9)), "n_shingles": [4, 4, 4, 4, 4, 6, 6, 6, 6],
                                        "tree": pa.array([0] * 9, pa.int32()), "label": labels})
    parts = {}
    for out in depth_scan(10)([batch]):
        for row in out.to_pylist():
            parts.setdefault(row["first"], set()).add(row["node"])
    # Five values tell the first two apart from the rest; the next need six; equal labels share their first set.
    assert parts == {0: {0, 1}, 3: {3, 4}, 6: {5, 6}, 7: {5, 7}, 8: {5, 8}}
