"""Indicator jobs over the clean bars of each symbol's latest download."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.config import DEFAULTS
from barforge.operators import indicators as I
from barforge.operators import recurrences as R
from barforge.operators.rows import earliest_rows as first_rows
from barforge.operators.rows import latest_row, latest_rows as last_rows
from barforge.plans.cleaning import clean_bars as store_clean_bars
from barforge.plans.cleaning import clean_bars_frame
from barforge.plans.layers import layer_path, publish_layer
from barforge.schema import BAR_COLUMNS

ID = ("symbol", "ts", "close")


def _bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_bars_frame(spark, tables_dir).select(*BAR_COLUMNS)


def price_features(spark, tables_dir):
    return I.price_features(_bars(spark, tables_dir)).select(*ID, *I.PRICE_FEATURES)


def true_range(spark, tables_dir):
    return I.true_range(_bars(spark, tables_dir)).select(*ID, "true_range")


def directional_movement(spark, tables_dir):
    return I.directional_movement(_bars(spark, tables_dir)).select(*ID, "plus_dm", "minus_dm")


def rate_of_change(spark, tables_dir):
    return I.rate_of_change(_bars(spark, tables_dir)).select(*ID, "roc")


def sma(spark, tables_dir):
    return I.sma(_bars(spark, tables_dir)).select(*ID, "sma20", "sma50")


def bollinger_bands(spark, tables_dir):
    return I.bollinger_bands(_bars(spark, tables_dir)).select(*ID, "bb_middle", "bb_upper", "bb_lower")


def historical_volatility(spark, tables_dir):
    return I.historical_volatility(_bars(spark, tables_dir)).select(*ID, "historical_volatility")


def rolling_statistics(spark, tables_dir):
    return I.rolling_statistics(_bars(spark, tables_dir)).select(
        *ID, "rolling_mean_20", "rolling_std_20", "rolling_volatility_20")


def _recur(spark, tables_dir, groups, cols):
    return R.add_recurrences(_bars(spark, tables_dir).select(*ID, "high", "low"), groups).select(*ID, *cols)


def ema(spark, tables_dir):
    return _recur(spark, tables_dir, [R.EMA], ["ema20", "ema50", "ema200"])


def rsi(spark, tables_dir):
    return _recur(spark, tables_dir, [R.RSI], ["rsi14"])


def macd(spark, tables_dir):
    return _recur(spark, tables_dir, [R.MACD], ["macd", "signal", "macd_histogram"])


def atr(spark, tables_dir):
    return _recur(spark, tables_dir, [R.ATR], ["atr14"])


def directional_index(spark, tables_dir):
    return _recur(spark, tables_dir, [R.DIRECTIONAL_INDEX], ["plus_di", "minus_di", "dx"])


def adx(spark, tables_dir):
    return _recur(spark, tables_dir, [R.ADX], ["adx"])


def supertrend(spark, tables_dir):
    return _recur(spark, tables_dir, [R.SUPERTREND], ["supertrend"])


def supertrend_reference_compat(spark, tables_dir):
    """Bands that never start leave every bar with the first label."""
    return _bars(spark, tables_dir).select(*ID, F.lit(R.BULLISH).alias("supertrend"))


def trend_flips(spark, tables_dir):
    """Bars where the seeded SuperTrend label changes, with bars since the previous change."""
    out = _recur(spark, tables_dir, [R.SUPERTREND, R.FLIPS], ["supertrend", "previous_label", "bars_since"])
    return out.where(F.col("bars_since").isNotNull())


def moving_averages(spark, tables_dir):
    return I.moving_averages(_bars(spark, tables_dir))


def momentum_indicators(spark, tables_dir):
    return I.momentum_indicators(_bars(spark, tables_dir))


def volatility_indicators(spark, tables_dir):
    return I.volatility_indicators(_bars(spark, tables_dir))


def trend_indicators(spark, tables_dir):
    return I.trend_indicators(_bars(spark, tables_dir))


def features_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every indicator over the clean bars, not stored."""
    return I.all_indicators(_bars(spark, tables_dir))


def all_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the clean layer, read it back, add all indicators and store the feature layer."""
    clean = store_clean_bars(spark, tables_dir).select(*BAR_COLUMNS)
    return publish_layer(I.all_indicators(clean), layer_path(spark, tables_dir, "all_indicators", "features"))


def latest_rows(spark, tables_dir):
    """Each symbol's newest 250 feature rows, oldest first."""
    return last_rows(features_frame(spark, tables_dir), DEFAULTS.latest_rows).orderBy("symbol", "ts")


def earliest_rows(spark, tables_dir):
    return first_rows(clean_bars_frame(spark, tables_dir), DEFAULTS.earliest_rows)


def latest_indicator_snapshot(spark, tables_dir):
    return latest_row(features_frame(spark, tables_dir))
