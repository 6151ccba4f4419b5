"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept.  ``run`` writes
every stage's result as Parquet and reads it again, so a failure never costs
more than the stage it happens in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from incentives.llm import mixing, near_duplicates, packing, repeats, rule_ensemble
from incentives.llm.encoding import tokenizer_file
from incentives.llm.rows import read_table, store


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier takes for poor ones."""
    scores = rule_ensemble.quality_scores(docs, read_table(spark, tables_dir, "labels"))
    return scores.where("predicted = 1").select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take passages of more than 50 words that occur more than once out of the texts."""
    return repeats.without_repeated_words(docs, words=51)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents by their sources' weights, in training order; some come twice."""
    return mixing.training_order(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts and pack their ids into sequences, numbered in training order: a row for each piece, with its ids."""
    return packing.pack_in_order(docs, tokenizer_file("byte_bpe_50k.json"), end=2, place=mixing.POSITION)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
