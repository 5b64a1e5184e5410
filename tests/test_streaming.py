"""Streaming jobs on a made-up trade feed: repeats, late reports and a restart."""

import datetime as dt
import os
import tempfile

from barforge.schema import TICKS
from barforge.streaming import sinks

T0 = dt.datetime(2026, 11, 2, 14, 0, 0)


def trade(i, minutes, price, size=1, late_hours=0, symbol="X"):
    ts = T0 + dt.timedelta(minutes=minutes)
    return (i, symbol, ts, price, size, "V", ts + dt.timedelta(hours=late_hours))


def land(spark, folder, rows):
    spark.createDataFrame(rows, TICKS).coalesce(1).write.mode("append").parquet(folder)


def test_merged_batches_give_the_same_rows(spark, tmp_path, monkeypatch):
    """Every second batch stores a new base; a batch that is written again sees only what was before it."""
    monkeypatch.setattr(sinks, "MERGE_EVERY", 2)
    table, current = sinks.KeyedTable(str(tmp_path / "t"), ["k"]), {}

    def rows(df):
        return {r.k: r.v for r in df.collect()}

    for n in range(7):
        batch = {k: 10 * n + k for k in range(n % 3, 5)}
        before = dict(current)
        for _ in range(2):  # the second time is a replay
            if n:
                assert rows(table.current(spark, before=n)) == before
            table.write_batch(spark.createDataFrame(list(batch.items()), "k int, v int"), n)
        current |= batch
        assert rows(table.current(spark)) == current
    assert table.rows(spark).where("batch <= 5").count() == 5
