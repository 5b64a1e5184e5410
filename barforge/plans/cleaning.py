"""Jobs of the raw and clean layers: ingest, clean, audit, quarantine, merge history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.operators import cleaning as C
from barforge.operators import history as H
from barforge.operators.universe import download_audit as audit_downloads
from barforge.operators.universe import history_gaps
from barforge.plans.layers import (BUCKET, layer_exists, layer_path, new_version, publish_layer, read_layer, read_newest,
                                   symbol_bucket, versions, write_buckets, write_layer)
from barforge.session import shared_dir
from barforge.schema import CLEAN_BARS, RAW_BARS
from barforge.sources.csv_files import read_bar_files, read_table_csv, write_table_csv
from barforge.sources.tables import (partitions_of, read_downloads, read_instruments, read_raw_bars,
                                     read_vendor_files)
from barforge.sources.vendor_files import file_bars, rejected_files

RAW_LAYER_COLUMNS = (*[f.name for f in RAW_BARS.fields], "requested_at")
BARS_PER_TASK = 100_000  # a bar carries dozens of columns through windows and sorts


def vendor_rows(raw: DataFrame, downloads: DataFrame) -> DataFrame:
    """Raw rows exactly as stored, with their download's request time (NULL when unknown).

    Columns beyond the fixed schema pass through after ``requested_at``.
    """
    stamps = downloads.select("fetch_id", "requested_at").dropDuplicates(["fetch_id"])
    extra = [c for c in raw.columns if c not in RAW_LAYER_COLUMNS]
    return raw.join(stamps, "fetch_id", "left").select(*RAW_LAYER_COLUMNS, *extra)


def ingest_vendor_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every vendor row in the raw layer, unparsed, with its request time.

    Fails naming the missing columns when the bar files lack a required one.
    """
    rows = vendor_rows(read_raw_bars(spark, tables_dir), read_downloads(spark, tables_dir))
    return publish_layer(rows, layer_path(spark, tables_dir, "ingest_vendor_bars", "raw"),
                         sort_by=("fetch_id", "seq"), partition_key="fetch_id")


def parse_bar_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.parse_bar_dates(read_raw_bars(spark, tables_dir))


def dedup_bars_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.dedup_first(C.parse_bar_dates(read_raw_bars(spark, tables_dir)))


def forward_fill_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    deduped = C.dedup_first(C.parse_bar_dates(read_raw_bars(spark, tables_dir)))
    return C.forward_fill(deduped)


def clean_bars_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean bars of each symbol's latest download, not stored."""
    raw = read_raw_bars(spark, tables_dir)
    return C.clean_bars(raw, read_downloads(spark, tables_dir), partitions_of(raw, BARS_PER_TASK))


def clean_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean each symbol's latest download and store the clean layer."""
    return publish_layer(clean_bars_frame(spark, tables_dir), layer_path(spark, tables_dir, "clean_bars", "clean"))


def clean_bar_files(spark: SparkSession, csv_path: str, out_path: str, symbol: str | None = None,
                    fmt: str = "parquet", date_format: str | None = None) -> DataFrame:
    """Clean headed vendor CSV files and store the clean layer at ``out_path``.

    Each symbol's newest file is cleaned by the same rules as ``clean_bars``; dates are
    ``YYYY-MM-DD`` unless ``date_format`` says otherwise (``DD/MM/YYYY``, ``YYYYMMDD``);
    the layer is written as Parquet or, with ``fmt="csv"``, as headed CSV.
    Returns the stored layer.
    """
    raw, downloads = read_bar_files(spark, csv_path, symbol, date_format)
    clean = C.clean_bars(raw, downloads)
    if fmt == "csv":
        write_table_csv(clean, out_path)
        return read_table_csv(spark, out_path, CLEAN_BARS)
    write_layer(clean, out_path)
    return read_layer(spark, out_path)


def import_vendor_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean daily bars of the CSV files that other vendors sent, each in its own column order and date format.

    Stored together with the list of rejected files and the columns they lack.
    """
    files = read_vendor_files(spark, tables_dir)
    bars = C.clean_downloads(file_bars(files)).select(
        F.col("fetch_id").alias("file_id"), "symbol", "ts", *C.VALUE_COLUMNS)
    with new_version(spark, layer_path(spark, tables_dir, "import_vendor_files", "vendor_bars")) as path:
        write_layer(bars, f"{path}/bars", sort_by=("file_id", "ts"))
        write_layer(rejected_files(files), f"{path}/rejected_files", sort_by=("file_id",))
    return read_layer(spark, f"{path}/bars")


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.cleaning_audit(read_raw_bars(spark, tables_dir))


def quarantine_bad_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every rejected raw row with its reason in the quarantine table."""
    return publish_layer(C.quarantine(read_raw_bars(spark, tables_dir)),
                         layer_path(spark, tables_dir, "quarantine_bad_bars", "quarantine"), sort_by=("fetch_id", "seq"))


HISTORY_BUCKETS = 64


def merge_into_history(spark: SparkSession, raw: DataFrame, downloads: DataFrame, path: str,
                       buckets: int = HISTORY_BUCKETS) -> DataFrame:
    """Merge cleaned downloads into the stored bar history at ``path``; return the whole history.

    Stored rows and new rows compete per (symbol, ts) on (request time,
    fetch id), so applying the same downloads again changes nothing. The
    history is partitioned by symbol bucket: a merge reads and rewrites only
    the buckets of symbols in the new downloads.
    """
    new = H.cleaned_with_precedence(raw, downloads).withColumn(BUCKET, symbol_bucket(buckets))
    if layer_exists(spark, path):
        stored = read_layer(spark, path)
        bucketed = BUCKET in stored.columns
        if bucketed:
            stored = stored.join(new.select(BUCKET).distinct(), BUCKET, "left_semi")
        merged = H.merge_bars(stored.select(*H.STORED_COLUMNS), new.drop(BUCKET))
        shared_dir(spark)
        # The touched buckets are read and rewritten: checkpoint the new rows
        # first. A history stored without buckets is rewritten whole, once.
        write_buckets(merged.checkpoint(eager=True), path, buckets, replace_all=not bucketed)
    else:
        write_buckets(H.merge_bars(new.drop(BUCKET)), path, buckets, replace_all=True)
    return read_layer(spark, path).drop(BUCKET)


def not_merged(spark: SparkSession, downloads: DataFrame, root: str) -> DataFrame:
    """The downloads that the history below ``root`` does not hold yet, fixed so that later steps see the same ones."""
    done = f"{root}/merged_downloads"
    shared_dir(spark)
    if versions(spark, done):
        downloads = downloads.join(read_newest(spark, done), "fetch_id", "left_anti")
    return downloads.checkpoint(eager=True)


def remember_merged(spark: SparkSession, downloads: DataFrame, root: str) -> None:
    """Add downloads to the list of merged ones; called last, so a run that fails before is repeated."""
    done = f"{root}/merged_downloads"
    ids = downloads.select("fetch_id")
    publish_layer(ids.unionByName(read_newest(spark, done)) if versions(spark, done) else ids, done, sort_by=("fetch_id",))


def upsert_bar_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all downloads that were not merged before into the stored bar history.

    They are applied as one batch; the merge rule makes that equal to
    applying them one at a time in request order.
    """
    raw = read_raw_bars(spark, tables_dir)
    stamps = read_downloads(spark, tables_dir).select("fetch_id", "requested_at").dropDuplicates(["fetch_id"])
    root = layer_path(spark, tables_dir, "upsert_bar_history", "state")
    new = not_merged(spark, raw.select("fetch_id").distinct().join(stamps, "fetch_id", "left"), root)
    if not new.isEmpty():
        merge_into_history(spark, raw.join(new.select("fetch_id"), "fetch_id", "left_semi"), new, f"{root}/history")
        remember_merged(spark, new, root)
    if not layer_exists(spark, f"{root}/history"):
        return H.bar_history(raw, new).select(*H.HISTORY_COLUMNS)  # no download at all
    return read_layer(spark, f"{root}/history").select(*H.HISTORY_COLUMNS)


def history_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged bar history computed from the tables, not stored."""
    h = H.bar_history(read_raw_bars(spark, tables_dir), read_downloads(spark, tables_dir))
    return h.select(*H.HISTORY_COLUMNS)


def select_range(spark: SparkSession, tables_dir: str, symbols=None,
                 start: str = "2021-01-01", end: str = "2026-01-01") -> DataFrame:
    return H.select_range(history_frame(spark, tables_dir), symbols, start, end)


def gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekdays, or for crypto days, that a symbol's merged history lacks between its bars."""
    return history_gaps(history_frame(spark, tables_dir))


def download_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit_downloads(read_downloads(spark, tables_dir), read_instruments(spark, tables_dir))

