"""Readers for the stored tables: vendor downloads, raw bars, trades, instruments, sessions, other vendors' files.

Every reader takes the folder that holds the tables; no path is built in.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from barforge.schema import (
    DOWNLOADS,
    INSTRUMENTS,
    RAW_BARS,
    REQUIRED_BAR_COLUMNS,
    SESSIONS,
    TICKS,
    VENDOR_FILES,
    conform,
    require_columns,
)


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table, stored as ``<name>.parquet`` in the folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read any table as stored, with the schema its files carry."""
    return spark.read.parquet(table_path(tables_dir, name))


ROWS_PER_TASK = 400_000


def partitions_of(table: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int | None:
    """Partitions for a shuffle of a stored table whose rows a task sorts or hashes in memory.

    None where the session's setting is enough. A large table needs more, so that a task's
    memory does not grow with it. Counting the rows of a stored table reads no column.
    """
    needed = math.ceil(table.count() / rows_per_task)
    return needed if needed > int(table.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def read_raw_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor bar rows, checked for the required columns and cast to the fixed schema.

    The check runs on the files' own schema, before any cast, so that a file
    missing ``close`` fails instead of reading as NULL.
    """
    df = read_table(spark, tables_dir, "raw_bars")
    require_columns(df, REQUIRED_BAR_COLUMNS)
    return conform(df, RAW_BARS)


def read_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The download log, read with its explicit schema."""
    return spark.read.schema(DOWNLOADS).parquet(table_path(tables_dir, "downloads"))


def read_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trade feed as delivered, read with its explicit schema."""
    return spark.read.schema(TICKS).parquet(table_path(tables_dir, "ticks"))


def read_instruments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reference rows of listed symbols, read with their explicit schema."""
    return spark.read.schema(INSTRUMENTS).parquet(table_path(tables_dir, "instruments"))


def read_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trading calendar, read with its explicit schema."""
    return spark.read.schema(SESSIONS).parquet(table_path(tables_dir, "sessions"))


def read_vendor_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Other vendors' CSV files with their whole text, read with their explicit schema."""
    return spark.read.schema(VENDOR_FILES).parquet(table_path(tables_dir, "vendor_files"))
