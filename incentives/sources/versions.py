"""Tables that micro-batches keep up to date, and a small file that names the folders to read.

Every batch writes new folders and then replaces the file ``current.json`` in
one step, so readers open only what belongs to the newest version and never
see half of one.  The file also names the version before, from which a
repeated batch starts again; so nothing is counted twice after a restart.
Folders that are no longer named stay where they are, for readers that still
use them; clearing them away is left to the storage's own rules.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from incentives.sources.storage import find

CURRENT = "current.json"


@dataclass(frozen=True)
class Version:
    """A table after one micro-batch: the folders of each of its parts, the oldest first."""

    batch_id: int = -1
    parts: dict[str, list[str]] = field(default_factory=dict)


def _stored(spark: SparkSession, table: str) -> list[Version]:
    files, where = find(spark, f"{table}/{CURRENT}")
    if not files.exists(where):
        return []
    stream = files.open(where)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return [Version(**v) for v in json.loads(text)]


def current_version(spark: SparkSession, table: str) -> Version:
    """The newest version; one without parts before the first batch."""
    return next(iter(_stored(spark, table)), Version())


def version_before(spark: SparkSession, table: str, batch_id: int) -> Version:
    """The version that batch ``batch_id`` starts from, also when it is repeated.

    Batches count from 0 for each streaming checkpoint, so a new checkpoint needs a new table.
    """
    return next((v for v in _stored(spark, table) if v.batch_id < batch_id), Version())


def publish(spark: SparkSession, table: str, version: Version, before: Version) -> None:
    """Make ``version`` the one that readers see."""
    files, where = find(spark, f"{table}/{CURRENT}")
    _, draft = find(spark, f"{table}/_{version.batch_id}.{CURRENT}")
    stream = files.create(draft, True)
    try:
        stream.write(bytearray(json.dumps([asdict(version), asdict(before)]).encode()))
    finally:
        stream.close()
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    kinds = getattr(hadoop, "Options$Rename")
    replace = spark.sparkContext._gateway.new_array(kinds, 1)
    replace[0] = kinds.OVERWRITE
    configuration = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop.FileContext.getFileContext(where.toUri(), configuration).rename(
        files.makeQualified(draft), files.makeQualified(where), replace)
