"""The whole daily job, and the incremental refresh of the feature layer.

``run_daily`` stores every layer in order: raw, clean, features, then the
analysis, dashboard tables and reports, all read from the stored feature
layer so nothing upstream is recomputed for each output. With
``restart=True`` it skips ingestion and starts from the stored raw layer.
``run_range`` does the same for bars of another interval or of a part of the history.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.operators import cleaning as C
from barforge.operators import history as H
from barforge.operators import indicators as I
from barforge.operators import stats as S
from barforge.operators.bars import check_interval, resample_bars
from barforge.plans.cleaning import merge_into_history, not_merged, remember_merged, vendor_rows
from barforge.plans.layers import (BUCKET, layer_exists, layer_path, new_version, newest_version, publish_layer, read_layer,
                                   read_newest, symbol_bucket, write_buckets)
from barforge.session import shared_dir
from barforge.plans.outputs import dashboard_tables, reports, write_reports, write_tables
from barforge.schema import BAR_COLUMNS, RAW_BARS, require_columns
from barforge.sources.csv_files import read_bar_files, write_table_csv
from barforge.sources.tables import read_downloads, read_raw_bars


class StageError(RuntimeError):
    """A pipeline stage failed; layers written before it are kept."""


def _stage(name, fn):
    try:
        return fn()
    except Exception as exc:
        raise StageError(f"stage {name} failed: {exc}") from exc


def run_daily(spark: SparkSession, tables_dir: str, root: str, restart: bool = False,
              generated: str = "") -> DataFrame:
    """Run ingest, clean, features, analysis, dashboard and reports; return the feature layer."""
    return _run(spark, _tables(spark, tables_dir), C.clean_bars, root, restart, generated)


def run_from_csv(spark: SparkSession, csv_path: str, root: str, restart: bool = False,
                 generated: str = "", export_csv: bool = True, date_format: str | None = None) -> DataFrame:
    """The daily run over headed vendor CSV files (a file, folder or glob) instead of tables.

    Each file is one download and its modification time the request time
    (see ``sources.csv_files``); ``date_format`` is the form of their dates. With ``export_csv`` the clean and feature
    layers are also stored as headed CSV below ``root/csv``.
    """
    return _run(spark, lambda: read_bar_files(spark, csv_path, date_format=date_format), C.clean_bars, root, restart,
                generated, export_csv)


DEFAULT_DAYS = 3650


def run_range(spark: SparkSession, tables_dir: str, root: str, start: str | None = None, end: str | None = None,
              interval: str = "1d", restart: bool = False, generated: str = "") -> DataFrame:
    """The whole run over bars of ``interval`` with ``start <= ts < end``; return the feature layer.

    The bars come from the history of all downloads. ``end`` is today unless given, and
    ``start`` 3,650 days before ``end``; both are dates like ``2024-12-31``. Bars are
    cut to the range before they are resampled, and indicators start afresh at the
    first one, so nothing outside the range changes a row.
    """
    last = date.fromisoformat(end) if end else datetime.now(timezone.utc).date()
    first = date.fromisoformat(start) if start else last - timedelta(days=DEFAULT_DAYS)
    if first >= last:
        raise ValueError(f"the range from {first} to {last} is empty")
    check_interval(interval)

    def bars(raw: DataFrame, downloads: DataFrame) -> DataFrame:
        history = H.select_range(H.bar_history(raw, downloads), None, first.isoformat(), last.isoformat())
        return resample_bars(history.select(*BAR_COLUMNS), interval)

    return _run(spark, _tables(spark, tables_dir), bars, root, restart, generated)


def _tables(spark: SparkSession, tables_dir: str) -> Callable[[], tuple[DataFrame, DataFrame]]:
    return lambda: (read_raw_bars(spark, tables_dir), read_downloads(spark, tables_dir))


def _run(spark: SparkSession, load: Callable[[], tuple[DataFrame, DataFrame]],
         bars_of: Callable[[DataFrame, DataFrame], DataFrame], root: str, restart: bool, generated: str,
         export_csv: bool = False) -> DataFrame:
    """All stages; ``load`` gives raw rows and the download log, ``bars_of`` makes bars of them.

    Every stage publishes a new version of its layer below ``root`` when it is complete.
    """
    def layer(name: str) -> str:
        return f"{root}/{name}"

    def ingest():
        if restart:
            newest_version(spark, layer("raw"))
            return
        rows = vendor_rows(*load())
        publish_layer(rows, layer("raw"), sort_by=("fetch_id", "seq"), partition_key="fetch_id")

    def clean():
        raw = read_newest(spark, layer("raw"))
        require_columns(raw, ("fetch_id", "seq", "requested_at"))
        raw = raw.select(*[f.name for f in RAW_BARS.fields], "requested_at")
        # The raw layer carries each download's request time.
        downloads = raw.select("fetch_id", "symbol", "requested_at").dropDuplicates(["fetch_id"]) \
            .withColumn("status", F.lit("ok"))
        publish_layer(bars_of(raw.drop("requested_at"), downloads), layer("clean"))

    def features():
        publish_layer(I.all_indicators(read_newest(spark, layer("clean")).select(*BAR_COLUMNS)), layer("features"))

    def analysis():
        bars = read_newest(spark, layer("features")).select(*BAR_COLUMNS, "daily_return")
        with new_version(spark, layer("analysis")) as path:
            write_tables({"full_analysis": S.full_analysis(bars), "seasonality": S.seasonality(bars)}, path)

    def dashboard():
        feats = read_newest(spark, layer("features"))
        with new_version(spark, layer("dashboard")) as path:
            write_tables(dashboard_tables(feats, feats.select(*BAR_COLUMNS, "daily_return")), path)

    def report():
        feats = read_newest(spark, layer("features"))
        with new_version(spark, layer("reports")) as path:
            write_reports(reports(feats.select(*BAR_COLUMNS, "daily_return"), generated), path)

    def export():
        if export_csv:
            write_table_csv(read_newest(spark, layer("clean")), f"{root}/csv/clean")
            write_table_csv(read_newest(spark, layer("features")), f"{root}/csv/features")

    for name, fn in (("ingest_vendor_bars", ingest), ("clean_bars", clean), ("all_indicators", features),
                     ("full_analysis", analysis), ("chart_series", dashboard), ("market_report", report),
                     ("export_csv", export)):
        _stage(name, fn)
    return read_newest(spark, layer("features"))


def daily_market_run(spark: SparkSession, tables_dir: str, restart: bool = False) -> DataFrame:
    """The full job into this tables folder's pipeline folder; ``restart`` begins with the raw layer stored there."""
    return run_daily(spark, tables_dir, layer_path(spark, tables_dir, "daily_market_run", "run"), restart)


def ranged_market_run(spark: SparkSession, tables_dir: str, start: str | None = None, end: str | None = "2026-10-23",
                      interval: str = "1wk", restart: bool = False) -> DataFrame:
    """The full job over weekly bars of the ten years before a day, into a folder of its own."""
    root = layer_path(spark, tables_dir, "ranged_market_run", "run")
    return run_range(spark, tables_dir, root, start, end, interval, restart)


FEATURE_BUCKETS = 64


def refresh_features(spark: SparkSession, history: DataFrame, first_change: DataFrame,
                     stored: DataFrame | None, path: str, buckets: int = FEATURE_BUCKETS) -> DataFrame:
    """Bring the stored feature layer at ``path`` up to date with ``history``.

    ``first_change`` holds, per symbol, the time of its earliest new or
    revised bar. Rows before it keep their stored values; from it on, the
    symbol's features are recomputed over its whole history (recurrences
    depend on every earlier bar) and replace the stored rows. The layer is
    partitioned by symbol bucket and only the buckets of changed symbols are
    rewritten; untouched buckets keep their files.
    """
    bars = history.select(*BAR_COLUMNS)
    if stored is None:
        write_buckets(I.all_indicators(bars), path, buckets, replace_all=True)
        return read_layer(spark, path).drop(BUCKET)
    touched = bars.join(first_change.select("symbol"), "symbol", "left_semi")
    fresh = I.all_indicators(touched).join(first_change, "symbol").where(F.col("ts") >= F.col("_from"))
    bucketed = BUCKET in stored.columns
    if bucketed:
        hit = first_change.select(symbol_bucket(buckets).alias(BUCKET)).distinct()
        stored = stored.join(hit, BUCKET, "left_semi").drop(BUCKET)
    kept = (stored.join(first_change, "symbol", "left")
            .where(F.col("_from").isNull() | (F.col("ts") < F.col("_from"))))
    merged = kept.drop("_from").unionByName(fresh.drop("_from"))
    # The new rows of the touched buckets are read from the layer being
    # rewritten, so they are checkpointed before the overwrite. A layer
    # stored without buckets is rewritten whole, once.
    shared_dir(spark)
    write_buckets(merged.checkpoint(eager=True), path, buckets, replace_all=not bucketed)
    return read_layer(spark, path).drop(BUCKET)


def changed_bars(bars: DataFrame, stored: DataFrame) -> DataFrame:
    """The bars that ``stored`` lacks or holds with other values."""
    values = BAR_COLUMNS[2:]
    old = stored.select("symbol", "ts", F.struct(*values).alias("_old"))
    return (bars.join(old, ["symbol", "ts"], "left")
            .where(F.col("_old").isNull() | ~F.struct(*values).eqNullSafe(F.col("_old"))).drop("_old"))


def refresh_from(spark: SparkSession, raw: DataFrame, downloads: DataFrame, root: str) -> DataFrame:
    """Merge the downloads not merged before into ``root``'s history and refresh its features.

    The merged download ids are stored beside the history, so a rerun with
    no new download finds nothing to do and leaves both layers unchanged. So does a
    download that repeats the bars already there.
    """
    hist_path, feat_path = f"{root}/history", f"{root}/features"
    new = not_merged(spark, downloads.where(F.col("status") == "ok"), root)
    stored = read_layer(spark, feat_path) if layer_exists(spark, feat_path) else None
    if new.isEmpty():
        if stored is not None:
            return stored.drop(BUCKET)
        return I.all_indicators(H.bar_history(raw, new).limit(0).select(*BAR_COLUMNS))
    rows = raw.join(new.select("fetch_id"), "fetch_id", "left_semi")
    history = merge_into_history(spark, rows, new, hist_path)
    # Only bars that the new downloads won can be new or revised.
    won = history.join(new.select("fetch_id"), "fetch_id", "left_semi").select(*BAR_COLUMNS)
    first_change = ((won if stored is None else changed_bars(won, stored))
                    .groupBy("symbol").agg(F.min("ts").alias("_from")).checkpoint(eager=True))
    if stored is None or not first_change.isEmpty():
        stored = refresh_features(spark, history.select(*H.HISTORY_COLUMNS), first_change, stored, feat_path)
    remember_merged(spark, new, root)
    return stored.drop(BUCKET)


def refresh_feature_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring this tables folder's stored history and feature layer up to date."""
    root = layer_path(spark, tables_dir, "refresh_feature_layer", "state")
    return refresh_from(spark, read_raw_bars(spark, tables_dir), read_downloads(spark, tables_dir), root)
