"""Trade checks on small made-up feeds: bad prices across hours, hours at session ends, exact delays."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from barforge.operators import trades as TR
from barforge.operators.stats import drawdown, exact_quantiles
from tests.helpers import bars

START = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)
TICKS = "trade_id long, symbol string, ts timestamp, price double, size long, venue string, received_at timestamp"


def feed(spark, prices, minutes, repeats=2):
    rows = [(i, "X", START + dt.timedelta(minutes=m), p, 1, "V", START + dt.timedelta(minutes=m, seconds=i))
            for i, (p, m) in enumerate(zip(prices, minutes))]
    return spark.createDataFrame(rows * repeats, TICKS)


def test_only_the_odd_trade_is_bad(spark):
    found = TR.bad_trades(feed(spark, [10.0, 100.0, 10.0, 11.0], [0, 1, 2, 3])).collect()
    assert [(r.trade_id, r.previous_price, r.next_price, r.reason) for r in found] == [(1, 10.0, 10.0, "outlier")]


def test_bad_trades_equal_a_plain_scan_over_many_hours(spark):
    rng = random.Random(5)
    prices = [rng.choice([10.0, 11.0, 12.0, 100.0, 1.0, 0.0, -3.0, math.nan]) for _ in range(400)]
    minutes = sorted(rng.randrange(60 * 200) for _ in prices)  # about two trades an hour, some hours without any
    wanted = {}
    for i, p in enumerate(prices):
        before = next((x for x in reversed(prices[:i]) if x > 0), None)
        after = next((x for x in prices[i + 1:] if x > 0), None)
        if not p > 0:
            wanted[i] = (before, after, "invalid")
        elif before and after and (p > 5 * max(before, after) or p < min(before, after) / 5):
            wanted[i] = (before, after, "outlier")
    found = {r.trade_id: (r.previous_price, r.next_price, r.reason) for r in TR.bad_trades(feed(spark, prices, minutes)).collect()}
    assert found == wanted and len({w[2] for w in wanted.values()}) == 2


def test_hours_at_the_ends_of_sessions(spark):
    def at(hour, minute=0):
        return START + dt.timedelta(hours=hour, minutes=minute)

    sessions = spark.createDataFrame(
        [(1, "V", "X", at(1, 30), at(3)), (2, "V", "X", at(1, 30), at(3)), (3, "W", "X", at(2, 59), at(3, 1))],
        "session_id long, venue string, symbol string, opens_at timestamp, closes_at timestamp")
    found = TR.trading_hours(feed(spark, [5.0, 6.0, 7.0], [10, 130, 300]), sessions).orderBy("hour").collect()
    hours = [(int((r.hour.timestamp() - START.timestamp()) // 3600), *r[2:]) for r in found]
    assert hours == [(0, 0, 1, "off_session", 5.0), (1, 1, 0, "quiet", 5.0), (2, 2, 1, "traded", 6.0),
                     (3, 1, 0, "quiet", 6.0), (5, 0, 1, "off_session", 7.0)]


@pytest.mark.parametrize("width", [1, 50, 10**6])
def test_exact_quantiles_equal_sorted_values(spark, width):
    """A third group is far larger than the others; steps hold one value, some, or all of them."""
    rng = random.Random(width)
    values = {None: [3], "a": [rng.randrange(40) for _ in range(101)], "b": [int(rng.expovariate(0.001)) for _ in range(9000)]}
    rows = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k string, v long")
    counts = rows.groupBy("k", "v").agg(F.count("*").alias("n"))
    found = exact_quantiles(counts, ["k"], "v", F.floor(F.col("v") / width), {"half": 50, "most": 99, "all": 100})
    assert {r.k: tuple(r)[1:] for r in found.collect()} == {
        k: tuple(sorted(vs)[math.ceil(p * len(vs) / 100) - 1] for p in (50, 99, 100)) for k, vs in values.items()}


def test_drawdown_names_the_largest_fall(spark):
    rows = drawdown(bars(spark, [100, 120, 90, 130, 0, 130])).orderBy("ts").collect()
    assert [r.drawdown and round(r.drawdown, 9) for r in rows] == [0, 0, -0.25, 0, None, 0]
    assert {(r.max_drawdown, r.max_drawdown_start.day, r.max_drawdown_end.day) for r in rows} == {(-0.25, 2, 3)}
    assert {tuple(r)[-3:] for r in drawdown(bars(spark, [0, 0])).collect()} == {(None, None, None)}
