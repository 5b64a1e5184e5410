"""The blocked EMA of long series equals the plain kernel and a pandas brute force."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from barforge.operators import recurrences as R
from barforge.operators.long_series import blocked_ema, trade_price_ema
from barforge.plans.ticks import tick_price_ema
from barforge.sources.tables import read_ticks


def test_blocked_equals_plain(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [("X" if i % 3 else "Y", start + dt.timedelta(minutes=7 * i), 100 + ((i * 37) % 101) / 10.0)
            for i in range(6000)]
    df = spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, close double")
    plain = R.add_recurrences(df.withColumn("high", F.col("close")).withColumn("low", F.col("close")),
                              [R.EMA])
    blocked = blocked_ema(df, "close", (20, 50, 200), F.date_trunc("day", "ts"))
    a = {(r["symbol"], r["ts"]): r for r in plain.collect()}
    for r in blocked.collect():
        p = a[(r["symbol"], r["ts"])]
        for c in ("ema20", "ema50", "ema200"):
            assert abs(r[c] - p[c]) < 1e-9 * max(1.0, abs(p[c])), (c, r[c], p[c])


def pandas_ema(pdf, spans, keys=("symbol",), order=("ts", "trade_id")):
    """Brute force: each series sorted in trade order, smoothed by pandas from its first price."""
    out = {}
    for _, g in pdf.sort_values([*keys, *order]).groupby(list(keys), dropna=False):
        for s in spans:
            ema = g["price"].ewm(alpha=2.0 / (s + 1.0), adjust=False).mean()
            for tid, v in zip(g["trade_id"], ema):
                out[(tid, s)] = v
    return out


def assert_close(got, expected):
    assert abs(got - expected) < 1e-9 * max(1.0, abs(expected)), (got, expected)


@pytest.fixture(params=[7, 64, 10_000])
def batch_rows(spark, request):
    """Arrow batch sizes; small ones make blocks span several batches."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    old = spark.conf.get(key)
    spark.conf.set(key, str(request.param))
    yield request.param
    spark.conf.set(key, old)


def test_trade_ema_matches_pandas_with_odd_trades(spark, batch_rows):
    start = dt.datetime(2026, 11, 2, 13, 30)
    rows = []
    for i in range(4000):
        sym = "HOT" if i % 5 else "COLD"
        ts = start + dt.timedelta(seconds=17 * (i // 2))          # pairs of trades share a time
        rows.append((i, sym, ts, 50 + ((i * 53) % 97) / 7.0))
    rows.append((4000, "HOT", start - dt.timedelta(hours=3), 49.0))   # earliest trade, listed last
    rows.append((4001, "HOT", start + dt.timedelta(hours=1), None))    # unpriced trade
    rows.append((4002, "COLD", start + dt.timedelta(hours=2), float("nan")))
    rows.append((4003, "ONE", start, 7.5))                              # single-trade series
    rows += [(5000 + i, "GAPPY", start + dt.timedelta(minutes=i), None if i % 4 else float(i))
             for i in range(200)]                                        # mostly unpriced
    rows += [(6000 + i, None, start + dt.timedelta(minutes=i), 3.0 + i) for i in range(30)]  # no symbol
    df = spark.createDataFrame(rows, "trade_id long, symbol string, ts timestamp_ntz, price double")
    spans = (20, 50, 200)
    got = trade_price_ema(df, spans).collect()
    assert len(got) == len(rows)
    priced = [r for r in rows if r[3] is not None and r[3] == r[3]]
    pdf = pd.DataFrame(priced, columns=["trade_id", "symbol", "ts", "price"])
    want = pandas_ema(pdf, spans)
    unpriced = {r[0] for r in rows} - {r[0] for r in priced}
    for r in got:
        for s in spans:
            if r["trade_id"] in unpriced:
                assert r[f"ema{s}"] is None
            else:
                assert_close(r[f"ema{s}"], want[(r["trade_id"], s)])


def test_tick_price_ema_job_on_the_feed(spark, sf001):
    got = tick_price_ema(spark, sf001).collect()
    feed = read_ticks(spark, sf001).select("trade_id", "symbol", "ts", "price").distinct().toPandas()
    assert len(got) == len(feed) == feed["trade_id"].nunique()
    want = pandas_ema(feed, (20, 50, 200))
    for r in got:
        for s in (20, 50, 200):
            assert_close(r[f"ema{s}"], want[(r["trade_id"], s)])
