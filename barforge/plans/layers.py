"""Where jobs store their layers, and how they write and read them.

Layers are Parquet folders below the shared checkpoint folder. A job that
computes a whole layer writes a new version of it each time:

    <layer>/versions/<version>/           the tables of one version
    <layer>/published/<number>-<version>  an empty file, made once the version is complete

The highest number names the version that readers get. A write that fails makes
no such file, so the version before it stays in use, and whoever holds an older
version goes on reading it. A run removes what it has written itself: the folder
of a failed write, and its own versions beyond the newest few.

Layers that are kept up to date in place (the bar history and the refreshed
features) have one folder; one that a job also reads in the same plan is
checkpointed first, which cuts the read from the write.
"""

from __future__ import annotations

import hashlib
import os
import re
import time
import uuid
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from barforge.session import work_dir


def tables_tag(tables_dir: str) -> str:
    """A readable, collision-free folder name for a tables folder."""
    norm = os.path.normpath(tables_dir)
    base = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(norm)) or "tables"
    return f"{base}-{hashlib.sha1(norm.encode()).hexdigest()[:8]}"


def layer_path(spark: SparkSession, tables_dir: str, job: str, layer: str) -> str:
    """The one folder of a job's layer, whether it has versions or is updated in place."""
    return work_dir(spark, "jobs", tables_tag(tables_dir), job, layer)


KEPT_VERSIONS = 3
_own_versions: dict[str, list[tuple[str, str]]] = defaultdict(list)  # published by this process, oldest first


def _hadoop_path(spark: SparkSession, path: str):
    """A path and its file system, whichever that is."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """The sorted names of what a folder holds; none if there is no such folder."""
    found, files = _hadoop_path(spark, folder)
    return sorted(f.getPath().getName() for f in files.listStatus(found)) if files.exists(found) else []


def _published(spark: SparkSession, layer: str) -> list[str]:
    """The names of all published versions with their numbers, oldest first."""
    return child_names(spark, f"{layer}/published")


def versions(spark: SparkSession, layer: str) -> list[str]:
    """The folders of all published versions of a layer, oldest first; all but the last are superseded."""
    return [f"{layer}/versions/{name.split('-')[1]}" for name in _published(spark, layer)]


def newest_version(spark: SparkSession, layer: str) -> str:
    """The folder of the version in use; ``FileNotFoundError`` if no write was ever completed."""
    found = versions(spark, layer)
    if not found:
        raise FileNotFoundError(f"no stored layer at {layer}")
    return found[-1]


@contextmanager
def new_version(spark: SparkSession, layer: str) -> Iterator[str]:
    """A new folder for one or more tables; readers of the layer get it once the block has ended.

    If the block fails, its folder is removed and the version before it stays in use.
    """
    name = uuid.uuid4().hex
    folder = f"{layer}/versions/{name}"
    try:
        yield folder
    except BaseException:
        _remove(spark, folder)
        raise
    number = max([time.time_ns(), *(int(n.split("-")[0]) + 1 for n in _published(spark, layer)[-1:])])
    entry = f"{layer}/published/{number:020d}-{name}"
    path, files = _hadoop_path(spark, entry)
    files.create(path).close()
    own = _own_versions[layer]
    own.append((entry, folder))
    while len(own) > KEPT_VERSIONS:
        for superseded in own.pop(0):
            _remove(spark, superseded)


def _remove(spark: SparkSession, path: str) -> None:
    """Delete what this process has made at ``path``, if anything."""
    found, files = _hadoop_path(spark, path)
    files.delete(found, True)


def publish_layer(df: DataFrame, layer: str, **kw) -> DataFrame:
    """Store ``df`` as the new version of a layer of one table, and return that version."""
    with new_version(df.sparkSession, layer) as path:
        write_layer(df, path, **kw)
    return read_layer(df.sparkSession, path)


def read_newest(spark: SparkSession, layer: str, table: str = "") -> DataFrame:
    """The layer as last published; ``table`` names one of several tables in it."""
    return read_layer(spark, f"{newest_version(spark, layer)}/{table}".rstrip("/"))


def write_layer(df: DataFrame, path: str, sort_by: tuple[str, ...] = ("symbol", "ts"),
                partition_key: str | None = None) -> None:
    """Write a table to ``path``, replacing what is there, with rows sorted by ``sort_by`` within each file.

    Jobs hand over frames already partitioned by their key, so by default
    no exchange is added; ``partition_key`` requests one.
    """
    out = df
    if partition_key and partition_key in df.columns:
        out = out.repartition(partition_key)
    cols = [c for c in sort_by if c in df.columns]
    if cols:
        out = out.sortWithinPartitions(*cols)
    out.write.mode("overwrite").parquet(path)


BUCKET = "symbol_bucket"


def symbol_bucket(buckets: int):
    """Stable bucket of a symbol, for layers that are rewritten a few symbols at a time."""
    from pyspark.sql import functions as F

    return F.pmod(F.xxhash64("symbol"), F.lit(buckets)).cast("int")


def write_buckets(df: DataFrame, path: str, buckets: int, replace_all: bool) -> None:
    """Write a layer partitioned by symbol bucket.

    With ``replace_all=False`` only the buckets present in ``df`` are
    replaced (dynamic partition overwrite); the others keep their files.
    """
    from pyspark.sql import functions as F

    out = df if BUCKET in df.columns else df.withColumn(BUCKET, symbol_bucket(buckets))
    out = out.repartition(BUCKET, "symbol").sortWithinPartitions(BUCKET, "symbol", "ts")
    (out.write.mode("overwrite")
     .option("partitionOverwriteMode", "static" if replace_all else "dynamic")
     .partitionBy(BUCKET).parquet(path))


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def layer_exists(spark: SparkSession, path: str) -> bool:
    """True when a completed write (its ``_SUCCESS`` marker) is at ``path``, on any file system."""
    marker, files = _hadoop_path(spark, path.rstrip("/") + "/_SUCCESS")
    return files.exists(marker)
