"""A quality classifier made of few weighted rules over text statistics.

Small trees are grown on labelled texts, and every path from a root becomes a
rule: a conjunction of thresholds.  A logistic regression with a lasso
penalty then weighs the rules and drops most of them (Friedman and Popescu
2008).  What is left is one Spark column expression.
"""

from __future__ import annotations

import math
import re

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incentives.llm.quality_rules import LABELLED, labelled_statistics
from incentives.llm.rows import read_table, store
from incentives.llm.text_stats import RATIOS, ratios, with_statistics

TREES = 20
DEPTH = 3
PENALTY = 0.001

Rule = tuple[tuple[str, str, float], ...]


def tree_rules(description: str, names: list[str]) -> list[Rule]:
    """All paths of the trees that Spark describes, each once: conditions (statistic, comparison, threshold)."""
    found: dict[Rule, None] = {}
    path: list[tuple[int, tuple[str, str, float]]] = []
    for line in description.splitlines():
        indent = len(line) - len(line.lstrip())
        if "Tree" in line:
            path = []
        elif m := re.search(r"(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            path = [p for p in path if p[0] < indent] + [(indent, (names[int(m[1])], m[2], float(m[3])))]
            found[tuple(sorted({c for _, c in path}))] = None
    return list(found)


def rule_column(rule: Rule) -> Column:
    """1 where all conditions of a rule hold, else 0."""
    holds = F.lit(True)
    for name, comparison, threshold in rule:
        holds = holds & (F.col(name) > threshold if comparison == ">" else F.col(name) <= threshold)
    return F.when(holds, 1.0).otherwise(0.0)


def learn_ensemble(rows: DataFrame, names: list[str]) -> tuple[float, dict[Rule, float]]:
    """The intercept and the weights of the rules that predict ``label`` (0 or 1) from statistics ``names``.

    ``rows`` is a small table.  With labels of one kind only, or none, there
    are no rules and the intercept is that of the labels' smoothed mean.
    """
    ones, total = rows.agg(F.sum("label"), F.count("*")).first()
    ones = ones or 0
    if ones in (0, total):
        mean = (ones + 1) / (total + 2)
        return math.log(mean / (1 - mean)), {}
    rows = VectorAssembler(inputCols=names, outputCol="stats").transform(rows.withColumn("label", F.col("label").cast("double")))
    forest = RandomForestClassifier(featuresCol="stats", numTrees=TREES, maxDepth=DEPTH, seed=3).fit(rows)
    rules = tree_rules(forest.toDebugString, names)
    held = rows.select("label", F.array(*[rule_column(r) for r in rules]).alias("held"))
    held = store(held, "held-rules").select("label", array_to_vector("held").alias("held"))
    lasso = LogisticRegression(featuresCol="held", elasticNetParam=1.0, regParam=PENALTY, maxIter=60).fit(held)
    return float(lasso.intercept), {r: float(w) for r, w in zip(rules, lasso.coefficients) if w}


def score(intercept: float, weights: dict[Rule, float]) -> Column:
    """The chance of label 1, from 0 to 1."""
    total = F.lit(intercept)
    for rule, weight in weights.items():
        total = total + rule_column(rule) * weight
    return 1 / (1 + F.exp(-total))


def held_out() -> Column:
    """Whether a document is kept from learning, for tests: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame, most_labelled: int = LABELLED) -> DataFrame:
    """Score documents (``doc_id``, ``text``) as ``labels`` (``doc_id``, ``quality``) marks them.

    Returns the struct ``doc`` with all columns of ``docs``, and ``held_out``,
    ``score`` and ``predicted``.  Learns from at most ``most_labelled`` labelled
    rows that are not held out.  Null and empty texts get a score like any other.
    """
    rows = labelled_statistics(docs, labels.where(~held_out()), "quality", most_labelled)
    intercept, weights = learn_ensemble(rows, list(RATIOS))
    whole = docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", "text")
    return (with_statistics(whole).withColumns(ratios())
            .select("doc", held_out().alias("held_out"), score(intercept, weights).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scores = quality_scores(docs, read_table(spark, tables_dir, "labels"))
    return scores.select("doc.doc_id", "held_out", "score", "predicted")
