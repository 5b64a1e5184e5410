"""Large tables are dealt over more tasks than the session is set to; made-up rows, with a low limit of rows for a task."""

import datetime as dt

from pyspark.sql import functions as F

from barforge.plans import cleaning, ticks
from barforge.schema import DOWNLOADS, RAW_BARS, TICKS
from barforge.sources import tables

DAY = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)


def test_trades_are_dealt_by_their_number(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables.partitions_of, "__defaults__", (10,))
    rows = [(i, f"S{i % 40}", DAY + dt.timedelta(minutes=i), 10.0, 1, "V", DAY) for i in range(400)]
    spark.createDataFrame(rows, TICKS).write.parquet(str(tmp_path / "ticks.parquet"))
    seen = []
    monkeypatch.setattr(ticks, "publish_layer", lambda df, *a, **k: seen.append(df) or df)
    assert ticks.quarantine_bad_trades(spark, str(tmp_path)).count() == 0
    assert "hour#" in (plan := seen[0]._jdf.queryExecution().toString()) and ", 40), REPARTITION_BY_NUM" in plan


def test_bars_are_dealt_by_their_number(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cleaning, "BARS_PER_TASK", 10, raising=False)
    bars = [(k, i, f"S{k}", f"2026-10-{1 + i:02d}", 5.0, 6.0, 4.0, 5.0, 5.0, 1.0) for k in range(40) for i in range(10)]
    log = [(k, f"S{k}", DAY.date(), DAY.date(), DAY, 1, "ok", None) for k in range(40)]
    spark.createDataFrame(bars, RAW_BARS).write.parquet(str(tmp_path / "raw_bars.parquet"))
    spark.createDataFrame(log, DOWNLOADS).write.parquet(str(tmp_path / "downloads.parquet"))
    found = cleaning.clean_bars_frame(spark, str(tmp_path))
    assert found.count() == 400
    assert found.select(F.spark_partition_id()).distinct().count() > 15
