"""The order topic: read as a batch or a stream, publish messages back.

Offline the topic is a Parquet export with Kafka's record columns; on a
cluster the same readers accept ``format="kafka"`` with its options.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incentives.schema import MESSAGES, RECORD_KEY
from incentives.sources.storage import stream_files


def spread(df: DataFrame, keys) -> DataFrame:
    """Hash-partition a scan that has fewer splits than the cluster has cores.

    A large topic already arrives in many splits and is left as it is.  A
    small export in one row group would otherwise decode on a single core;
    partitioning it by ``keys`` (the record key) spreads that work, and the
    later removal of copies on the same key needs no second shuffle.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # A remote (Spark Connect) session cannot count splits; leave the scan as it is.
        return df
    if splits >= cores:
        return df
    return df.repartition(cores, *keys)


def read_messages(spark: SparkSession, path: str | None = None, format: str = "parquet",
                  options: dict | None = None) -> DataFrame:
    """The topic as a batch DataFrame, one row per delivered record.

    File exports are read with the declared record schema.  With
    ``format="kafka"`` the options name the brokers and topic and Kafka
    supplies the same columns.
    """
    reader = spark.read.format(format).options(**(options or {}))
    if format == "kafka":
        return spread(reader.load(), RECORD_KEY)
    return spread(reader.schema(MESSAGES).load(path), RECORD_KEY)


def read_message_stream(spark: SparkSession, path: str | None = None, format: str = "parquet",
                        options: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic as a streaming DataFrame.

    For a file export, ``path`` is a folder or a single file.  Kafka streams start at the earliest offset unless the
    options say otherwise, so a fresh job misses nothing.
    """
    opts = dict(options or {})
    if format == "kafka":
        opts.setdefault("startingOffsets", "earliest")
        return spark.readStream.format("kafka").options(**opts).load()
    reader = spark.readStream.format(format).schema(MESSAGES).options(**opts)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return stream_files(spark, reader, path)


def topic_records(messages: DataFrame) -> DataFrame:
    """The columns that identify and carry a record."""
    return messages.select(*RECORD_KEY, "value", "timestamp")


def publish_messages(messages: DataFrame, path: str | None = None, format: str = "parquet",
                     options: dict | None = None, mode: str = "append") -> None:
    """Write messages (``value`` text or bytes, ``timestamp``) to a topic or folder.

    Kafka takes ``value`` and ignores ``timestamp``; a folder keeps both.
    """
    out = messages.withColumn("value", F.col("value").cast("binary"))
    writer = out.write.format(format).options(**(options or {}))
    if format == "kafka":
        writer.save()
    else:
        writer.mode(mode).save(path)


def read_published(spark: SparkSession, path: str, extra: str = "") -> DataFrame:
    """Messages written by :func:`publish_messages` to a folder, value as text."""
    schema = f"value BINARY, timestamp TIMESTAMP{', ' + extra if extra else ''}"
    df = spark.read.schema(schema).parquet(path)
    return df.withColumn("value", F.col("value").cast("string"))
