"""Streaming jobs over vendor download files as they land.

Each landed file is one download's rows. The file source records every file
it has processed in the query checkpoint, so a restarted job neither skips
nor repeats a download.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barforge.operators.history import HISTORY_COLUMNS, cleaned_with_precedence
from barforge.plans.cleaning import RAW_LAYER_COLUMNS
from barforge.schema import RAW_BARS, REQUIRED_BAR_COLUMNS, require_columns
from barforge.streaming.sinks import KeyedTable, listing_in_few_tasks


def raw_bar_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None,
                   check_columns: bool = True) -> DataFrame:
    """Vendor rows landing in ``landing``, read with the fixed raw schema.

    The landed files' own schema is checked first: a file set missing a
    required column fails the job instead of reading that column as NULL.
    """
    if check_columns:
        require_columns(spark.read.parquet(landing), REQUIRED_BAR_COLUMNS)
    reader = spark.readStream.schema(RAW_BARS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def start_raw_ingest(spark: SparkSession, landing: str, downloads: DataFrame, out_path: str,
                     checkpoint: str, trigger: dict | None = None,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append every landed row, exactly once, to the raw layer with its request time."""
    stamps = downloads.select("fetch_id", "requested_at").dropDuplicates(["fetch_id"])
    with listing_in_few_tasks(spark):
        rows = raw_bar_stream(spark, landing, max_files_per_trigger).join(stamps, "fetch_id", "left") \
            .select(*RAW_LAYER_COLUMNS)
        return (rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"availableNow": True})).format("parquet").start(out_path))


def history_table(path: str) -> KeyedTable:
    """The stored bar history: per (symbol, ts) the row of the latest download holding it."""
    return KeyedTable(path, ["symbol", "ts"], order=["requested_at", "fetch_id"])


class HistoryMerger:
    """``foreachBatch`` handler: clean each landed download on its own and merge it."""

    def __init__(self, path: str, downloads: DataFrame):
        self.table = history_table(path)
        self.downloads = downloads

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.table.write_batch(cleaned_with_precedence(batch, self.downloads), batch_id)


def start_history_merge(spark: SparkSession, landing: str, downloads: DataFrame, table_path: str,
                        checkpoint: str, trigger: dict | None = None,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    with listing_in_few_tasks(spark):
        stream = raw_bar_stream(spark, landing, max_files_per_trigger)
        return (stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"availableNow": True}))
                .foreachBatch(HistoryMerger(table_path, downloads)).start())


def merged_history(spark: SparkSession, table_path: str) -> DataFrame:
    return history_table(table_path).current(spark).select(*HISTORY_COLUMNS)
