"""A keyed table kept current by a streaming query, exactly once.

Each micro-batch writes its rows to ``<path>/batch=<id>``, replacing that
folder. A replayed batch (after a failure between the write and the commit of
the query's checkpoint) therefore rewrites the same folder instead of adding
rows twice. Reading the table takes, for every key, the row that wins by a
precedence order: by default the newest batch, or a value order when the
rows themselves say which one is newer.

After every ``MERGE_EVERY`` batches the winners so far are stored as a new version of
``<path>/_merged``. Readers take the newest version and only the batches after it, so
what a read costs does not grow with the number of batches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.plans.layers import child_names, layer_exists, new_version, versions

BATCH, UPTO = "batch", "upto"
MERGE_EVERY = 10
BACKLOG_BATCHES = 25
LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_TASKS = 32


def files_per_batch(spark: SparkSession, landing: str, least: int) -> int:
    """How many landed files a batch takes: ``least``, or more where a backlog would need over ``BACKLOG_BATCHES`` batches.

    Every batch costs time for its plan and its commits, however little it reads. A batch of
    many files is read by many tasks, so catching up takes longer only by the rows to read.
    """
    files = sum(not name.startswith(("_", ".")) for name in child_names(spark, landing))
    return max(least, math.ceil(files / BACKLOG_BATCHES))


@contextmanager
def listing_in_few_tasks(spark: SparkSession) -> Iterator[None]:
    """Let reads and streams that start inside list their files in at most ``LISTING_TASKS`` tasks.

    Spark otherwise starts a task for every landed file, for each batch anew, which takes longer than the listing.
    """
    before = spark.conf.get(LISTING)
    spark.conf.set(LISTING, str(LISTING_TASKS))
    try:
        yield
    finally:
        spark.conf.set(LISTING, before)


class KeyedTable:
    def __init__(self, path: str, keys: Sequence[str], order: Sequence[str] | None = None):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.order = list(order) if order else [BATCH]

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Store one micro-batch's rows, replacing any earlier attempt of the same batch."""
        df.write.mode("overwrite").parquet(f"{self.path}/{BATCH}={batch_id}")
        if batch_id % MERGE_EVERY == MERGE_EVERY - 1:
            self.merge(df.sparkSession, batch_id)

    def merge(self, spark: SparkSession, batch_id: int) -> None:
        """Store the winners of all batches up to this one as the new base of readers."""
        rows = self.rows(spark, batch_id + 1)
        with new_version(spark, f"{self.path}/_merged") as version:
            self.winners(rows, keep_batch=True).write.parquet(f"{version}/{UPTO}={batch_id}")

    def batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows stored by one micro-batch."""
        return spark.read.parquet(f"{self.path}/{BATCH}={batch_id}")

    def exists(self, spark: SparkSession) -> bool:
        return has_batches(spark, self.path)

    def rows(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Rows that hold every key's winner, with their batch id; only batches before ``before`` when given.

        A replayed batch asks for what was before it, so a base that already holds it is passed over.
        """
        recent = spark.read.option("basePath", self.path).parquet(self.path)
        if before is not None:
            recent = recent.where(F.col(BATCH) < before)
        for version in reversed(versions(spark, f"{self.path}/_merged")):
            upto = max((int(name.split("=")[1]) for name in child_names(spark, version)), default=None)
            if upto is not None and (before is None or upto < before):
                base = spark.read.parquet(f"{version}/{UPTO}={upto}")
                return base.unionByName(recent.where(F.col(BATCH) > upto))
        return recent

    def current(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The winning row of every key (no batch column)."""
        return self.winners(self.rows(spark, before))

    def winners(self, df: DataFrame, keep_batch: bool = False) -> DataFrame:
        """The winning row of every key among ``df``, rows of this table already narrowed down.

        Narrowing by key columns first (one symbol, recent times) is safe:
        every row of a key competes only with rows of the same key.
        """
        others = [c for c in df.columns if c not in self.keys and (keep_batch or c != BATCH)]
        rank: Column = F.struct(*[F.col(c) for c in self.order])
        won = df.groupBy(*self.keys).agg(F.max_by(F.struct(*others), rank).alias("_w"))
        return won.select(*self.keys, *[F.col(f"_w.{c}").alias(c) for c in others])


def has_batches(spark: SparkSession, path: str) -> bool:
    """True once any micro-batch has been stored under ``path``."""
    return any(name.startswith(f"{BATCH}=") and layer_exists(spark, f"{path}/{name}") for name in child_names(spark, path))
