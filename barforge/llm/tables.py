"""Reading corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.session import work_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def row_key(*columns: str) -> Column:
    """A 64-bit key of a row's values: never null, and equal only for rows that are equal in all ``columns``."""
    return F.xxhash64(*(F.col(c).isNull() for c in columns), *columns)


def without_rows(rows: DataFrame, key: Column, rejected: DataFrame) -> DataFrame:
    """The rows whose ``key`` is not among the values of ``rejected``, a table of one column, whatever names ``rows`` has."""
    name = "_" * (1 + max(map(len, rows.columns)))  # longer than any other name
    return rows.join(rejected.distinct().toDF(name), key == F.col(name), "left_anti")


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result once and read it back, so later steps neither repeat nor depend on its lineage.

    Once it is written nothing reads its shuffles again, so Spark deletes them at once.
    """
    spark = df.sparkSession
    path = work_dir(spark, "llm", name, fresh=True)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.mode("overwrite").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
