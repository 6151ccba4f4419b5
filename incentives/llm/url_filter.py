"""URL filter: curated rules first, then a classifier for all that no rule decides.

The classifier is a logistic regression on hashed character n-grams of host
and path.  It learns from a small table of labelled URLs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incentives.llm.rows import read_table, store

RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"))
LABELLED = 10_000
"""URLs to learn from at most: those with the smallest hashes."""
REGULARIZATION = 0.3
LENGTHS = (3, 4, 5)
FEATURES = 1 << 14

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, _CAPITALS, _SMALL), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def apply_rules(rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path``, and its verdict; null if none does.

    A rule fits its own host and all subdomains, where the path starts with the rule's.
    """
    rule, verdict = F.when(F.lit(False), ""), F.when(F.lit(False), "")
    for text, decision in sorted(rules, key=lambda r: -len(r[0])):
        of, slash, start = text.partition("/")
        fits = ((F.col("host") == of) | F.col("host").endswith("." + of)) & F.col("path").startswith(slash + start)
        rule, verdict = rule.when(fits, text), verdict.when(fits, decision)
    return rule, verdict


def grams(lengths: Sequence[int] = LENGTHS) -> Column:
    """Character n-grams of ``host`` and ``path``, each marked with where it comes from.  All digits count as 0."""
    parts = []
    for mark, part in (("h", F.concat(F.lit("^"), "host", F.lit("$"))), ("p", F.concat(F.lit("^"), "path"))):
        text = F.translate(part, "123456789", "000000000")
        for n in lengths:
            starts = F.sequence(F.lit(1), F.greatest(F.char_length(text) - n + 1, F.lit(1)))
            parts.append(F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(n)))))
    return F.array_distinct(F.concat(*parts))


def _features(urls: DataFrame) -> DataFrame:
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features").transform(urls.withColumn("grams", grams()))


def learn_urls(labelled: DataFrame, most: int = LABELLED) -> LogisticRegressionModel | None:
    """Learn from a table with ``url`` and whether it is ``wanted``, or from ``most`` of its rows.

    Without URLs of both kinds there is nothing to learn, and no
    model.  Rows without a URL or label are left out.
    """
    known = (labelled.where("url is not null and wanted is not null").orderBy(F.xxhash64("url"), "url", "wanted").limit(most)
             .select(host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), F.col("wanted").cast("double").alias("label")))
    known = store(known, "labelled-urls")
    if known.select("label").distinct().count() < 2:
        return None
    return LogisticRegression(regParam=REGULARIZATION, maxIter=50).fit(_features(known))


def judge_urls(urls: DataFrame, rules: Sequence[tuple[str, str]], model: LogisticRegressionModel | None) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the classifier's ``score`` (1: allow) to rows with a ``url``.

    Without a model, URLs that no rule fits are allowed.  A null URL, or one
    without ``://``, has an empty host and path and is judged like any other.
    """
    rule, decision = apply_rules(rules)
    rows = urls.withColumns({"host": host(F.col("url")), "path": path(F.col("url"))}).withColumn("rule", rule)
    if model is None:
        rows = rows.withColumn("score", F.lit(1.0))
    else:
        rows = (model.transform(_features(rows)).withColumn("score", vector_to_array("probability")[1])
                .drop("grams", "features", "rawPrediction", "probability", "prediction"))
    return rows.withColumn("verdict", F.coalesce(decision, F.when(F.col("score") >= 0.5, "allow").otherwise("block")))


def filtered_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict on the address of every page, learned from addresses that people have rated."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    model = learn_urls(read_table(spark, tables_dir, "labelled_urls"))
    return judge_urls(pages, RULES, model).select("page_id", "host", "path", "rule", "verdict", "score")
