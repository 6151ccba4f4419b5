"""Where jobs keep their outputs and streaming checkpoints.

Everything goes under the session's ``spark.checkpoint.dir``, which on a
cluster names a shared folder that survives the loss of any executor.  Only
a local session without one gets a fresh local folder; a cluster session
without one is refused rather than writing to one machine's disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader


def scratch_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a new local one if unset."""
    try:
        context = spark.sparkContext
    except Exception:
        # A remote (Spark Connect) session has no context here; it must name the folder.
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        return root.rstrip("/")
    root = context.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not context.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
            root = tempfile.mkdtemp(prefix="incentives-")
        context.setCheckpointDir(root)
        root = context.getCheckpointDir() or root
    return root.rstrip("/")


def find(spark: SparkSession, path: str):
    """The file system of a path and the path itself, as Hadoop sees them."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    """Whether anything has been written at ``path``."""
    files, where = find(spark, path)
    return files.exists(where)


def stream_files(spark: SparkSession, reader: DataStreamReader, path: str) -> DataFrame:
    """Load a file stream from a folder, whatever its name and depth, or from a single file.

    File streams read folders only, so a single file is its folder filtered by name.
    """
    files, where = find(spark, path)
    if files.exists(where) and files.getFileStatus(where).isFile():
        return reader.option("pathGlobFilter", where.getName()).load(where.getParent().toString())
    return reader.option("recursiveFileLookup", "true").load(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for an operator that reads it twice.

    The rows are checkpointed into the session's checkpoint folder (shared
    on a cluster), which also cuts the lineage: a lost executor re-reads the
    checkpoint instead of recomputing everything before it.
    """
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the scratch root for one run of a job."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex}"


def table_path(tables_dir: str, name: str) -> str:
    """The Parquet file or folder of table ``name`` under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
