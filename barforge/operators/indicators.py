"""Indicator bundles: each keeps every bar and appends its columns.

A bundle runs its native windows first and its recurrences last, in one
kernel, so a bundle costs one exchange on the series key and at most one
Python stage. ``all_indicators`` fuses all six bundles the same way rather
than chaining them, which would add an exchange per kernel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barforge.config import DEFAULTS, IndicatorSettings
from barforge.operators import recurrences as R
from barforge.operators import windows as W

PRICE_FEATURES = ("daily_return", "log_return", "high_low_range", "candle_body_size")


def _base(df: DataFrame) -> list[str]:
    return list(df.columns)


def price_features(df: DataFrame, keys: Sequence[str] = ("symbol",), time: str = "ts") -> DataFrame:
    """Simple and log return, bar range and candle body."""
    return df.withColumns(W.price_feature_cols(keys, time))


def true_range(df: DataFrame, keys=("symbol",), time="ts") -> DataFrame:
    return df.withColumn("true_range", W.true_range_col(keys, time))


def directional_movement(df: DataFrame, keys=("symbol",), time="ts") -> DataFrame:
    return df.withColumns(W.directional_movement_cols(keys, time))


def rate_of_change(df: DataFrame, s: IndicatorSettings = DEFAULTS, keys=("symbol",), time="ts") -> DataFrame:
    return df.withColumn("roc", W.rate_of_change_col(s.roc_period, keys, time))


def sma(df: DataFrame, s: IndicatorSettings = DEFAULTS, keys=("symbol",), time="ts") -> DataFrame:
    return df.withColumns(W.sma_cols(s, keys, time))


def bollinger_bands(df: DataFrame, s: IndicatorSettings = DEFAULTS, keys=("symbol",), time="ts") -> DataFrame:
    return df.withColumns(W.bollinger_cols(s, keys, time))


def _with_temp(df: DataFrame, name: str, col) -> tuple[DataFrame, bool]:
    if name in df.columns:
        return df, False
    return df.withColumn(name, col), True


def historical_volatility(df: DataFrame, s: IndicatorSettings = DEFAULTS, keys=("symbol",), time="ts") -> DataFrame:
    df, temp = _with_temp(df, "log_return", W.log_return_col(keys, time))
    out = df.withColumn("historical_volatility", W.historical_volatility_col(s, keys, time))
    return out.drop("log_return") if temp else out


def rolling_statistics(df: DataFrame, s: IndicatorSettings = DEFAULTS, keys=("symbol",), time="ts") -> DataFrame:
    """Rolling mean and deviation of close, and rolling deviation of simple returns."""
    df, temp = _with_temp(df, "daily_return", W.daily_return_col(keys, time))
    out = df.withColumns(W.rolling_stat_cols(s, keys, time))
    return out.drop("daily_return") if temp else out


def recurrences(df: DataFrame, groups: Sequence[str], s: IndicatorSettings = DEFAULTS,
                keys=("symbol",), time="ts") -> DataFrame:
    return R.add_recurrences(df, groups, s, keys, time)


def moving_averages(df: DataFrame, s: IndicatorSettings = DEFAULTS, keys=("symbol",), time="ts") -> DataFrame:
    """Simple moving averages, then exponential ones."""
    base = _base(df)
    out = R.add_recurrences(sma(df, s, keys, time), [R.EMA], s, keys, time)
    new = [f"sma{n}" for n in s.sma_windows] + [f"ema{n}" for n in s.ema_spans]
    return out.select(*base, *new)


def momentum_indicators(df: DataFrame, s: IndicatorSettings = DEFAULTS, keys=("symbol",), time="ts") -> DataFrame:
    """RSI, MACD with signal and histogram, and rate of change."""
    base = _base(df)
    out = R.add_recurrences(rate_of_change(df, s, keys, time), [R.RSI, R.MACD], s, keys, time)
    return out.select(*base, f"rsi{s.rsi_period}", "macd", "signal", "macd_histogram", "roc")


def volatility_indicators(df: DataFrame, s: IndicatorSettings = DEFAULTS, keys=("symbol",), time="ts") -> DataFrame:
    """ATR, Bollinger bands and historical volatility."""
    base = _base(df)
    out = historical_volatility(bollinger_bands(df, s, keys, time), s, keys, time)
    out = R.add_recurrences(out, [R.ATR], s, keys, time)
    return out.select(*base, f"atr{s.atr_period}", "bb_middle", "bb_upper", "bb_lower", "historical_volatility")


def trend_indicators(df: DataFrame, s: IndicatorSettings = DEFAULTS, keys=("symbol",), time="ts",
                     reference_compat: bool = False) -> DataFrame:
    """ADX and the SuperTrend label."""
    st = R.SUPERTREND_COMPAT if reference_compat else R.SUPERTREND
    return R.add_recurrences(df, [R.ADX, st], s, keys, time)


def feature_columns(s: IndicatorSettings = DEFAULTS) -> list[str]:
    """The indicator columns of ``all_indicators``, in output order."""
    n = s.rolling_window
    return [*PRICE_FEATURES,
            *[f"sma{w}" for w in s.sma_windows], *[f"ema{w}" for w in s.ema_spans],
            f"rsi{s.rsi_period}", "macd", "signal", "macd_histogram", "roc",
            f"atr{s.atr_period}", "bb_middle", "bb_upper", "bb_lower", "historical_volatility",
            f"rolling_mean_{n}", f"rolling_std_{n}", f"rolling_volatility_{n}",
            "adx", "supertrend"]


def all_indicators(df: DataFrame, s: IndicatorSettings = DEFAULTS, keys=("symbol",), time="ts",
                   reference_compat: bool = False) -> DataFrame:
    """Every indicator column after the input's columns.

    All window columns are computed first (they share one sort), then one
    kernel adds every recurrence.
    """
    base = _base(df)
    stage1 = df.withColumns({**W.price_feature_cols(keys, time),
                             **W.sma_cols(s, keys, time),
                             "roc": W.rate_of_change_col(s.roc_period, keys, time),
                             **W.bollinger_cols(s, keys, time)})
    stage2 = stage1.withColumns({"historical_volatility": W.historical_volatility_col(s, keys, time),
                                 **W.rolling_stat_cols(s, keys, time)})
    st = R.SUPERTREND_COMPAT if reference_compat else R.SUPERTREND
    out = R.add_recurrences(stage2, [R.EMA, R.RSI, R.MACD, R.ATR, R.ADX, st], s, keys, time)
    return out.select(*base, *[c for c in feature_columns(s) if c not in base])
