"""Small tables written once per micro-batch, for ``foreachBatch`` jobs.

A micro-batch that is replayed after a failure gets the same batch id, so a
job that reads version ``id - 1`` and overwrites version ``id`` of its tables
gives the same result however often the batch runs: output is exactly-once.
Batch ids grow by one from 0, so the previous version always exists.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from streamfold.functions.formatting import render_tuple

VERSION_COLUMN = "version"
#: Versions of a state table that a running job leaves behind: a restart needs the last one or two,
#: and readers of an earlier one get some time.
KEPT_VERSIONS = 10
#: The versions of each state table whose folders this process has made and not yet removed.
_written: dict[tuple[str, str], list[int]] = {}


def version_path(root: str, name: str, version: int | str) -> str:
    return os.path.join(root, name, f"{VERSION_COLUMN}={version}")


def write_version(df: DataFrame, root: str, name: str, version: int | str) -> None:
    df.write.mode("overwrite").parquet(version_path(root, name, version))


def write_state(df: DataFrame, root: str, name: str, version: int) -> None:
    """Write a version of a state table, of which only the latest is needed.

    Versions whose folders this process made are removed, but for the last ones. So a long run
    leaves a bounded number of them. Folders of an earlier run stay.
    """
    write_tracked(df, root, name, version, lambda old: old <= version - KEPT_VERSIONS)


def write_tracked(df: DataFrame, root: str, name: str, version: int,
                  needless: Callable[[int], bool]) -> None:
    """Write a version, then remove those that are ``needless`` and whose folders this process made."""
    held = _written.setdefault((root, name), [])
    if version not in held and not _folder(df.sparkSession, root, name, version, "exists"):
        held.append(version)
    write_version(df, root, name, version)
    for old in [x for x in held if needless(x)]:
        _folder(df.sparkSession, root, name, old, "delete", True)
        held.remove(old)


def _folder(spark: SparkSession, root: str, name: str, version: int, action: str, *args) -> bool:
    """Ask the file system that holds a version's folder about it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(version_path(root, name, version))
    return getattr(path.getFileSystem(spark._jsc.hadoopConfiguration()), action)(path, *args)


def write_text_version(df: DataFrame, root: str, name: str, version: int | str) -> None:
    """Write rows as text lines, ``(a,b,c)``, under their version."""
    df.select(render_tuple(*df.columns)).write.mode("overwrite").text(version_path(root, name, version))


def read_version(spark: SparkSession, root: str, name: str, version: int,
                 schema: str) -> DataFrame:
    """Version ``version`` of a table; before the first batch, an empty table."""
    if version < 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(root, name, version))


def latest_version(spark: SparkSession, root: str, name: str) -> int | None:
    """The highest numeric version written so far, or None."""
    path = os.path.join(root, name)
    try:
        versions = spark.read.parquet(path).select(VERSION_COLUMN).distinct()
    except AnalysisException:
        return None
    numeric = versions.filter(F.col(VERSION_COLUMN).cast("long").isNotNull())
    row = numeric.agg(F.max(F.col(VERSION_COLUMN).cast("long"))).first()
    return None if row is None or row[0] is None else int(row[0])


def read_all_versions(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Every version's rows together, without the version column."""
    return spark.read.parquet(os.path.join(root, name)).drop(VERSION_COLUMN)
