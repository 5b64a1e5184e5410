"""Spark session helpers: a tuned builder and the shared working folder.

Jobs that store layers or cut lineage write under the folder that the cluster
names in ``spark.checkpoint.dir``. Only a local session without that setting
gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "barforge",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or fetch a session configured for bar analytics.

    AQE stays on so joins against small per-symbol tables become broadcasts
    at run time once their real size is known, and skewed partitions split.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # The per-series kernels spend far more time per byte than JVM
        # operators; keep coalesced partitions small so they stay parallel.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the context.

    On a cluster the folder must be configured; a local session without one
    gets a fresh folder, which is the only case where this sets it.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="barforge-")
        spark.conf.set(CHECKPOINT_CONF, path)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def work_dir(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A folder below the shared checkpoint folder.

    ``fresh=True`` adds a unique component, for runs that must not see the
    files of an earlier run.
    """
    base = shared_dir(spark).rstrip("/")
    pieces = [base, "barforge", *parts]
    if fresh:
        pieces.append(uuid.uuid4().hex[:12])
    path = "/".join(pieces)
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
