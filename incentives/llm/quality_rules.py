"""Quality rules as a learned decision list over text statistics.

Rules are found one after another (sequential covering, Cohen 1995).  A rule
for poor texts grows by the threshold that gains most on the labelled texts
still covered, loses its last conditions again if texts set aside say so, and
then takes what it covers out of the data.  The list becomes one conditional
Spark expression; a text that no rule covers is kept.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incentives.llm.rows import read_table, store
from incentives.llm.text_stats import RATIOS, ratios, with_statistics

LABELLED = 20_000
"""Labelled texts to learn from, those with the smallest hashes."""
CUTS = 32
MOST_RULES = 16
MOST_CONDITIONS = 4
LEAST_PRECISION, LEAST_COVERED = 0.95, 3
"""A rule must cover this many of the texts set aside and be right this often, since good texts should stay."""


@dataclass(frozen=True)
class Condition:
    name: str
    above: bool
    threshold: float

    def column(self) -> Column:
        return F.col(self.name) > self.threshold if self.above else F.col(self.name) <= self.threshold

    def __str__(self) -> str:
        return f"{self.name} {'>' if self.above else '<='} {self.threshold:.4g}"


def _all(conditions) -> Column:
    out = F.lit(True)
    for c in conditions:
        out = out & c.column()
    return out


def _grow(rows: DataFrame, names: list[str], cuts: dict[str, list[float]]) -> list[Condition]:
    """Add the condition with the largest information gain until only poor texts are covered."""
    rule: list[Condition] = []
    while len(rule) < MOST_CONDITIONS:
        # For each statistic, how many texts lie between neighbouring thresholds.
        places = F.array(*[F.struct(F.lit(i).alias("stat"), F.size(F.filter(
            F.array(*[F.lit(c) for c in cuts[n]]), lambda c: c < F.col(n))).alias("place")) for i, n in enumerate(names)])
        counts = (rows.where(_all(rule)).select("poor", F.inline(places)).groupBy("stat", "place")
                  .agg(F.sum("poor").alias("poor"), F.count("*").alias("all")).collect())
        poor, total = (sum(r[k] for r in counts if r["stat"] == 0) for k in ("poor", "all"))
        if not poor or poor == total:
            return rule
        best = (0.0, None)
        for i, name in enumerate(names):
            for k, cut in enumerate(cuts[name]):
                below = [r for r in counts if r["stat"] == i and r["place"] <= k]
                p, n = sum(r["poor"] for r in below), sum(r["all"] for r in below)
                for above, p, n in ((False, p, n), (True, poor - p, total - n)):
                    if p and n < total:
                        gain = p * (math.log2(p / n) - math.log2(poor / total))
                        best = max(best, (gain, Condition(name, above, cut)), key=lambda b: b[0])
        if best[1] is None:
            return rule
        rule.append(best[1])
    return rule


def _prune(rows: DataFrame, rule: list[Condition]) -> tuple[list[Condition], int, int]:
    """The first conditions that do best on ``rows``, with the poor texts and all texts that they cover."""
    counts = [f(F.when(_all(rule[:k]), v)) for k in range(1, len(rule) + 1) for f, v in ((F.sum, F.col("poor")), (F.count, F.lit(1)))]
    found = rows.agg(*[c.alias(f"c{i}") for i, c in enumerate(counts)]).first()
    sizes = [(found[2 * k] or 0, found[2 * k + 1]) for k in range(len(rule))]
    value = lambda k: (2 * sizes[k][0] - sizes[k][1]) / max(sizes[k][1], 1)
    best = max(range(len(rule)), key=lambda k: (value(k), -k))
    return rule[:best + 1], *sizes[best]


def learn_rules(rows: DataFrame, names: list[str]) -> list[list[Condition]]:
    """Rules for poor texts from a small table with statistics ``names``, ``poor`` (0 or 1) and a boolean ``aside``.

    With no poor text, or none that the statistics tell apart, the list is empty.
    """
    steps = [i / CUTS for i in range(1, CUTS)]
    found = rows.approxQuantile(names, steps, 0.001) if names else []
    # Thresholds halfway between values, so that equal statistics fall on one side.
    cuts = {n: sorted({(a + b) / 2 for a, b in zip(v, v[1:]) if a < b} | set(v[:1])) for n, v in zip(names, found) if v}
    for n in cuts:
        smallest = rows.where(F.col(n) > cuts[n][0]).agg(F.min(n)).first()[0]
        cuts[n] = sorted({*cuts[n], *([(cuts[n][0] + smallest) / 2] if smallest is not None else [])})
    names, rules = list(cuts), []
    while names and len(rules) < MOST_RULES:
        rule = _grow(rows.where("not aside"), names, cuts)
        if not rule:
            break
        rule, poor, covered = _prune(rows.where("aside"), rule)
        if covered < LEAST_COVERED or poor < LEAST_PRECISION * covered:
            # No rule worth having begins with this statistic; try the others.
            names.remove(rule[0].name)
            continue
        rules.append(rule)
        rows = rows.where(~_all(rule))
    return rules


def verdict(rules: list[list[Condition]]) -> tuple[Column, Column]:
    """Whether a text is kept, and the text of the first rule that covers it (null if none)."""
    kept, reason = F.when(F.lit(False), True), F.when(F.lit(False), "")
    for rule in rules:
        kept = kept.when(_all(rule), False)
        reason = reason.when(_all(rule), " and ".join(map(str, rule)))
    return kept.otherwise(True), reason


def labelled_statistics(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """Ratios of at most ``most`` labelled texts: those whose ids have the smallest hashes.

    Returns ``doc_id``, the ratios and ``label``.  Rows without an id or a label
    are left out.  Only the sample's ids are sent to all tasks.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).groupBy("doc_id")
             .agg(F.min(label).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    texts = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    return store(with_statistics(texts).select("doc_id", "label", *[c.alias(n) for n, c in ratios().items()]), "labelled")


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's word statistics, and whether it passes the basic limits and the learned rules."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    rows = labelled_statistics(docs, read_table(spark, tables_dir, "labels"), "quality", LABELLED)
    rows = rows.select(*RATIOS, (1 - F.col("label")).alias("poor"), (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("aside"))
    kept, reason = verdict(learn_rules(rows, list(RATIOS)))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    stats = with_statistics(docs).drop("text").withColumns(ratios())
    return stats.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        failed.alias("base_failed"), (~failed & kept).alias("kept"), reason.alias("rule"))
