"""Approximate quantiles keep their stated rank error against all sorted values."""

from barforge.operators.bars import dedup_trades
from barforge.operators.windows import with_daily_return
from barforge.plans import analysis, ticks
from barforge.plans.cleaning import clean_bars_frame
from barforge.functions.columns import utc_date
from barforge.sources.tables import read_ticks

ERROR = 0.01


def check(found, values, shares):
    """``found`` maps a group to its count and quantiles, ``values`` to all of its values."""
    assert found.keys() == values.keys() and found
    for group, (n, *quantiles) in found.items():
        known = values[group]
        assert n == len(known) and quantiles == sorted(quantiles)
        for p, v in zip(shares, quantiles):
            assert sum(x <= v for x in known) >= (p - ERROR) * n and sum(x < v for x in known) <= (p + ERROR) * n


def grouped(rows):
    found = {}
    for *group, value in rows:
        found.setdefault(tuple(group), []).append(value)
    return found


def test_return_quantiles(spark, sf001):
    returns = with_daily_return(clean_bars_frame(spark, sf001)).where("daily_return is not null").select("symbol", "daily_return")
    found = {(r[0],): r[1:] for r in map(tuple, analysis.approx_return_quantiles(spark, sf001).collect())}
    check(found, grouped(returns.collect()), (0.05, 0.25, 0.5, 0.75, 0.95))


def test_trade_price_quantiles(spark, sf001):
    prices = dedup_trades(read_ticks(spark, sf001)).select("symbol", utc_date("ts"), "price")
    found = {r[:2]: r[2:] for r in map(tuple, ticks.approx_tick_price_quantiles(spark, sf001).collect())}
    check(found, grouped(prices.collect()), (0.05, 0.5, 0.95))
