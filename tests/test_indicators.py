"""Indicators against values worked by hand from their definitions."""

from pyspark.sql import functions as F

from barforge.config import IndicatorSettings
from barforge.operators import indicators as I
from barforge.operators import recurrences as R
from tests.helpers import bars, column, rounded

CLOSES = [10, 11, 12, 11, 13]
SMALL = IndicatorSettings(sma_windows=(3,), ema_spans=(3,), rsi_period=2, atr_period=2, adx_period=2,
                          supertrend_period=2, supertrend_multiplier=0.25, rolling_window=3, bb_window=3)


def test_price_features(spark):
    out = I.price_features(bars(spark, CLOSES))
    assert rounded(column(out, "daily_return")) == [None, 0.1, 0.090909, -0.083333, 0.181818]
    assert column(out, "high_low_range") == [2.0] * 5


def test_sma_and_rolling_std(spark):
    out = I.rolling_statistics(I.sma(bars(spark, CLOSES), SMALL), SMALL)
    assert rounded(column(out, "sma3")) == [None, None, 11.0, 11.333333, 12.0]
    assert rounded(column(out, "rolling_std_3")) == [None, None, 1.0, 0.57735, 1.0]


def test_recurrences(spark):
    out = R.add_recurrences(bars(spark, CLOSES), [R.EMA, R.RSI, R.ATR, R.DIRECTIONAL_INDEX, R.ADX,
                                                  R.SUPERTREND], SMALL)
    assert column(out, "ema3") == [10, 10.5, 11.25, 11.125, 12.0625]
    assert rounded(column(out, "rsi2")) == [None, None, 100.0, 50.0, 83.333333]
    assert column(out, "atr2") == [None, 2.0, 2.0, 2.0, 2.5]
    assert rounded(column(out, "dx")) == [None, 100.0, 100.0, 14.285714, 65.217391]
    assert rounded(column(out, "adx")) == [None, None, 100.0, 57.142857, 61.180124]
    assert column(out, "supertrend") == ["Bullish", "Bullish", "Bullish", "Bearish", "Bullish"]


def test_true_range(spark):
    out = I.true_range(bars(spark, CLOSES))
    assert column(out, "true_range") == [2.0, 2.0, 2.0, 2.0, 3.0]


def test_supertrend_reference_compat_never_changes(spark):
    out = I.trend_indicators(bars(spark, CLOSES), SMALL, reference_compat=True)
    assert column(out, "supertrend") == ["Bullish"] * 5


def test_flat_series(spark):
    flat = bars(spark, [5.0] * 30, spread=0.0)
    out = I.all_indicators(flat)
    row = out.orderBy(F.col("ts").desc()).first()
    assert row["daily_return"] == 0.0 and row["atr14"] == 0.0
    assert row["rsi14"] is None and row["adx"] is None


def test_monotone_rsi(spark):
    up = R.add_recurrences(bars(spark, range(1, 31)), [R.RSI])
    down = R.add_recurrences(bars(spark, range(30, 0, -1)), [R.RSI])
    assert column(up, "rsi14")[-1] == 100.0
    assert column(down, "rsi14")[-1] == 0.0


def test_warmup_rows(spark):
    out = I.all_indicators(bars(spark, [100 + (i % 7) - (i % 3) for i in range(60)]))
    rows = out.orderBy("ts").collect()

    def first_set(name):
        return next(i for i, r in enumerate(rows) if r[name] is not None)

    assert first_set("sma20") == 19 and first_set("sma50") == 49
    assert first_set("ema200") == 0 and first_set("rsi14") == 14 and first_set("atr14") == 13
    assert first_set("roc") == 10 and first_set("historical_volatility") == 20
    assert first_set("rolling_volatility_20") == 20 and first_set("bb_upper") == 19
    for r in rows:
        assert abs(r["macd_histogram"] - (r["macd"] - r["signal"])) < 1e-9
        if r["bb_upper"] is not None:
            assert abs((r["bb_upper"] - r["bb_middle"]) - (r["bb_middle"] - r["bb_lower"])) < 1e-9


def test_all_indicators_is_one_python_stage_and_one_exchange(spark):
    out = I.all_indicators(bars(spark, range(40)))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FlatMapGroupsInPandas") == 1
    assert plan.count("Exchange hashpartitioning") == 1
