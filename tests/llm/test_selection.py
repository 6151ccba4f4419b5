"""Statistics, learned filters, fingerprints, mixing and shards; texts and labels are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from incentives.llm import fingerprints, mixing, quality_rules, rule_ensemble, shards, url_filter
from incentives.llm.text_stats import with_statistics
from tests.conftest import tables_dir

WORDS = "river stone light morning paper window garden letter".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(99)) for _ in range(n))


def labelled(spark, n=400):
    rng = random.Random(4)
    rows = [(i, prose(rng, 40) if i % 4 else " ".join(f"{w}***" for w in prose(rng, 40).split()), int(i % 4 > 0)) for i in range(n)]
    both = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    return both.select("doc_id", "text"), both.select("doc_id", "quality")


def test_repeated_words_and_lines(spark):
    texts = ["a b c d e x a b c d e", "a a a a a a a", "a b\na b\n \n \nc", "", None, "\x0b one\u00a0two ", "a b c d e f g h"]
    rows = with_statistics(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    for text, row in zip(texts, rows):
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        again = {i + k for i, r in enumerate(runs) if Counter(runs)[r] > 1 for k in range(5)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
    assert [r.n_dup_lines for r in rows] == [0, 0, 1, 0, 0, 0, 0]


def test_rules_find_what_sets_poor_texts_apart(spark):
    docs, labels = labelled(spark)
    rows = quality_rules.labelled_statistics(docs, labels, "quality", 1000)
    rows = rows.select("*", (1 - F.col("label")).alias("poor"), (F.col("doc_id") % 3 == 0).alias("aside"))
    rules = quality_rules.learn_rules(rows, list(quality_rules.RATIOS))
    kept, _ = quality_rules.verdict(rules)
    assert rows.where(kept != (F.col("poor") == 0)).count() == 0
    assert quality_rules.learn_rules(rows.where("poor = 0"), list(quality_rules.RATIOS)) == []


def test_ensemble_is_right_on_texts_held_out(spark):
    docs, labels = labelled(spark)
    scores = rule_ensemble.quality_scores(docs, labels).select("doc.doc_id", "held_out", "score", "predicted")
    held = scores.where("held_out").join(labels, "doc_id")
    assert held.count() > 50 and held.where("predicted != quality").count() == 0
    alone = rule_ensemble.quality_scores(docs, labels.where("false")).agg(F.min("score"), F.max("score")).first()
    assert tuple(alone) == (0.5, 0.5)


def test_url_parts_and_longest_rule(spark):
    urls = {"http://WWW.Example.com/en/a?x": ("www.example.com", "/en/a", "www.example.com/en/", "allow"),
            "x://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
            "x://notexample.com/EN/#f": ("notexample.com", "/EN/", "com/", "allow"),
            "x://b.net/es/://q": ("b.net", "/es/://q", "net/es/", "block"), "x://com": ("com", "", None, "allow"),
            "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow")}
    rows = url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), url_filter.RULES, None).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in rows} == urls


def test_url_classifier_carries_labels_over(spark):
    rows = [(f"http://shop{i}.test/casino/{i}", False) for i in range(40)] + [(f"http://site{i}.test/news/{i}", True) for i in range(40)]
    rows += [(None, True), ("http://shop1.test", None), (rows[0][0], True)]
    model = url_filter.learn_urls(spark.createDataFrame(rows, "url string, wanted boolean"))
    asked = spark.createDataFrame([("x://shop77.test/casino/9",), ("x://site81.test/news/5",)], "url string")
    assert [r.verdict for r in url_filter.judge_urls(asked, (), model).orderBy("url").collect()] == ["block", "allow"]


def test_url_classifier_is_right_on_addresses_held_out(spark):
    rated = spark.read.parquet(tables_dir("sf0.01") + "/labelled_urls.parquet")
    held = F.crc32("url") % 4 == 0
    judged = url_filter.judge_urls(rated.where(held), (), url_filter.learn_urls(rated.where(~held)))
    right = judged.agg(F.avg((F.col("wanted") == (F.col("verdict") == "allow")).cast("int"))).first()[0]
    assert right > 0.78
    assert url_filter.learn_urls(rated.where("wanted")) is None


def test_fingerprints_survive_an_insertion(spark):
    rng = random.Random(1)
    text = prose(rng, 600)
    pairs = [(text, text), (text, "new words here " + text), (text, prose(rng, 600)), ("", ""), (None, text), ("short", "short")]
    df = spark.createDataFrame(pairs, "a string, b string").select(fingerprints.fingerprint("a").alias("a"), fingerprints.fingerprint("b").alias("b"))
    near = [r[0] for r in df.select(fingerprints.containment("a", "b")).collect()]
    assert near[0] == near[3] == near[5] == 1 and near[1] > 0.9 and near[2] < 0.1 and near[4] == 0


@pytest.mark.parametrize("n", [0, 1, 600])
def test_mix_meets_targets_and_schedules(spark, n):
    rng = random.Random(2)
    sources = ["a", "b", "c", None]
    rows = [(i, prose(rng, rng.randrange(1, 60)), sources[min(i % 8, 3)]) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix(docs).collect()
    assert len(got) == n
    for source in {r.source for r in got} if n > 1 else ():
        own = [r for r in got if r.source == source]
        assert own[0].source_size == sum(r.size for r in own) and own[0].target <= 2 * own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 60
        assert all(0 <= p <= 1 and r.taken <= 2 * r.size for r in own for p in r.positions)
    assert mixing.training_order(docs).count() == sum(len(r.positions) for r in got if r.taken)


def test_shards_are_even_and_slots_gapless(spark):
    rng = random.Random(3)
    rows = [(i, "copy " * 30 if i % 3 == 0 else prose(rng, rng.randrange(1, 90)), i % 5) for i in range(900)] + [(900, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind int")
    for count in (8, 3):
        got = shards.shard_documents(docs, {"length": F.length("text"), "kind": F.col("kind")}, shards=count).collect()
        sizes = Counter()
        for r in got:
            sizes[r.shard] += r.size
        assert len(got) == 901 and len(sizes) == count and max(sizes.values()) < 1.06 * min(sizes.values())
        for s in sizes:
            assert sorted(r.slot for r in got if r.shard == s) == list(range(sum(r.shard == s for r in got)))
    assert shards.shard_documents(docs.where("false"), {"kind": F.col("kind")}, target_bytes=100).count() == 0


def test_thousands_of_shards(spark):
    items = spark.range(6_000).select(F.col("id").alias("item"), F.lit(1).alias("weight"), F.rand(1).alias("a"), F.rand(2).alias("b"))
    sizes = [r[0] for r in shards.kd_split(items, ["a", "b"], 2_000).groupBy("shard").count().select("count").collect()]
    assert len(sizes) == 2_000 and sum(sizes) == 6_000 and max(sizes) <= 5
