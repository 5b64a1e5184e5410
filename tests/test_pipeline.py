"""The daily run and the incremental refresh of the feature layer."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from barforge.operators import history as H
from barforge.operators import indicators as I
from barforge.operators.bars import resample_bars
from barforge.plans import pipeline
from barforge.plans.layers import newest_version
from barforge.schema import BAR_COLUMNS
from barforge.sources.tables import read_downloads, read_raw_bars
from tests.test_invariants import _close, _sorted


def test_refresh_after_each_download_equals_one_computation(spark, sf0001):
    raw = read_raw_bars(spark, sf0001)
    downloads = read_downloads(spark, sf0001)
    order = [r["fetch_id"] for r in downloads.where(F.col("status") == "ok")
             .orderBy("requested_at", "fetch_id").collect()]
    root = tempfile.mkdtemp(prefix="refresh-test-")
    for i in range(1, len(order) + 1):
        seen = downloads.where(F.col("fetch_id").isin(order[:i]))
        result = pipeline.refresh_from(spark, raw, seen, root)
    once = I.all_indicators(H.bar_history(raw, downloads).select(*BAR_COLUMNS))
    _close(_sorted(once), _sorted(result.select(*once.columns)))
    again = pipeline.refresh_from(spark, raw, downloads, root)
    assert again.count() == result.count()


def test_a_download_that_repeats_known_bars_changes_no_feature_file(spark, sf0001, tmp_path):
    raw, downloads = read_raw_bars(spark, sf0001), read_downloads(spark, sf0001).where(F.col("status") == "ok")
    root = str(tmp_path)

    def files():
        return {os.path.join(d, f) for d, _, names in os.walk(f"{root}/features") for f in names}

    rows = pipeline.refresh_from(spark, raw, downloads, root).count()
    before = files()
    # Made up: the same downloads once more under new ids, a year later.
    again = [raw.unionByName(raw.withColumn("fetch_id", F.col("fetch_id") + 10**6)), downloads.unionByName(
        downloads.withColumns({"fetch_id": F.col("fetch_id") + 10**6, "requested_at": F.col("requested_at") + F.expr("interval 365 days")}))]
    assert pipeline.refresh_from(spark, *again, root).count() == rows
    assert files() == before


def test_refresh_without_any_download_is_empty(spark, sf0001, tmp_path):
    raw, downloads = read_raw_bars(spark, sf0001), read_downloads(spark, sf0001)
    found = pipeline.refresh_from(spark, raw, downloads.where("status = 'failed'"), str(tmp_path))
    assert found.count() == 0 and "supertrend" in found.columns


def test_daily_run_restart_gives_same_rows(spark, sf0001):
    root = tempfile.mkdtemp(prefix="daily-test-")
    full = _sorted(pipeline.run_daily(spark, sf0001, root))
    restarted = _sorted(pipeline.run_daily(spark, sf0001, root, restart=True))
    _close(full, restarted)
    for layer, part in (("raw", ""), ("clean", ""), ("features", ""), ("analysis", "full_analysis"),
                        ("dashboard", "series"), ("reports", "")):
        assert os.path.isfile(os.path.join(newest_version(spark, f"{root}/{layer}"), part, "_SUCCESS")), layer


def test_restart_without_raw_layer_fails(spark, sf0001):
    with pytest.raises(pipeline.StageError, match="ingest_vendor_bars"):
        pipeline.run_daily(spark, sf0001, tempfile.mkdtemp(prefix="daily-test-"), restart=True)


def write_vendor_files(spark, tables_dir, folder):
    """Each successful download of the tables as a vendor CSV file, in file order, dated by its request."""
    ok = read_downloads(spark, tables_dir).where(F.col("status") == "ok").select("fetch_id", "requested_at")
    raw = read_raw_bars(spark, tables_dir).join(ok, "fetch_id").toPandas()
    for (fetch_id, symbol), rows in raw.groupby(["fetch_id", "symbol"]):
        path = os.path.join(folder, f"download-{fetch_id}", f"{symbol}.csv")
        os.makedirs(os.path.dirname(path))
        rows = rows.sort_values("seq")
        rows.rename(columns={"bar_date": "Date", "open": "Open", "high": "High", "low": "Low", "close": "Close",
                             "adj_close": "Adj Close", "volume": "Volume"})[
            ["Date", "Open", "High", "Low", "Close", "Adj Close", "Volume"]].to_csv(path, index=False)
        stamp = rows["requested_at"].iloc[0].timestamp()
        os.utime(path, (stamp, stamp))


def test_run_from_vendor_csv_equals_run_from_tables(spark, sf0001):
    files = tempfile.mkdtemp(prefix="vendor-csv-")
    write_vendor_files(spark, sf0001, files)
    from_tables = pipeline.run_daily(spark, sf0001, tempfile.mkdtemp(prefix="daily-test-")).drop("fetch_id")
    root = tempfile.mkdtemp(prefix="daily-csv-test-")
    from_csv = pipeline.run_from_csv(spark, os.path.join(files, "*", "*.csv"), root).drop("fetch_id")
    _close(_sorted(from_tables), _sorted(from_csv.select(*from_tables.columns)))
    exported = spark.read.option("header", True).csv(os.path.join(root, "csv", "features"))
    assert exported.count() == from_csv.count()
    assert os.path.isdir(os.path.join(root, "reports"))


def test_bars_outside_the_range_change_no_row(spark, sf0001, tmp_path):
    """The range run over all downloads equals indicators over only the bars in range."""
    start, end = "2021-03-10", "2023-07-05"
    found = pipeline.run_range(spark, sf0001, str(tmp_path / "a"), start, end, "1wk")
    history = H.bar_history(read_raw_bars(spark, sf0001), read_downloads(spark, sf0001))
    inside = resample_bars(H.select_range(history, None, start, end), "1wk")
    _close(_sorted(found), _sorted(I.all_indicators(inside).select(*found.columns)))
    first, last = found.agg(F.min("ts"), F.max("ts")).first()
    assert str(first) == "2021-03-08 00:00:00" and str(last) == "2023-07-03 00:00:00"
    again = pipeline.run_range(spark, "/no/such/tables", str(tmp_path / "a"), start, end, "1wk", restart=True)
    _close(_sorted(found), _sorted(again))


def test_ranges_that_hold_nothing_and_unknown_intervals_are_refused(spark, sf0001, tmp_path):
    for args in ({"start": "2024-01-02", "end": "2024-01-02"}, {"interval": "1h"}, {"end": "31/12/2024"}):
        with pytest.raises(ValueError):
            pipeline.run_range(spark, sf0001, str(tmp_path), **args)
