"""Indicators that are plain Spark window expressions over each series.

Offsets and frames count bars, not calendar time. A sliding statistic is NULL
until its whole frame holds values, and standard deviations are sample ones.
All of these share one window specification, so Spark sorts each partition
once for all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.config import DEFAULTS, IndicatorSettings
from barforge.functions.columns import rolling, safe_div, series_window


def daily_return_col(keys: Sequence[str] = ("symbol",), time: str = "ts") -> Column:
    """``close / previous close - 1``; NULL on the first bar and after a zero close."""
    w = series_window(keys, time)
    return safe_div(F.col("close"), F.lag("close").over(w)) - F.lit(1.0)


def log_return_col(keys: Sequence[str] = ("symbol",), time: str = "ts") -> Column:
    """Natural log of ``close / previous close``; NULL where the ratio is not positive."""
    w = series_window(keys, time)
    ratio = safe_div(F.col("close"), F.lag("close").over(w))
    return F.when(ratio > 0, F.ln(ratio))


def with_daily_return(df: DataFrame, keys: Sequence[str] = ("symbol",), time: str = "ts",
                      name: str = "daily_return") -> DataFrame:
    """Add the simple return unless the column is already there."""
    if name in df.columns:
        return df
    return df.withColumn(name, daily_return_col(keys, time))


def price_feature_cols(keys: Sequence[str] = ("symbol",), time: str = "ts") -> dict[str, Column]:
    return {
        "daily_return": daily_return_col(keys, time),
        "log_return": log_return_col(keys, time),
        "high_low_range": F.col("high") - F.col("low"),
        "candle_body_size": F.abs(F.col("close") - F.col("open")),
    }


def true_range_col(keys: Sequence[str] = ("symbol",), time: str = "ts") -> Column:
    """Largest of the bar's range and its gaps from the previous close.

    ``greatest`` skips NULL, so the first bar's true range is ``high - low``.
    """
    prev_close = F.lag("close").over(series_window(keys, time))
    return F.greatest(F.col("high") - F.col("low"),
                      F.abs(F.col("high") - prev_close),
                      F.abs(F.col("low") - prev_close))


def directional_movement_cols(keys: Sequence[str] = ("symbol",), time: str = "ts") -> dict[str, Column]:
    """+DM and -DM: the rise in high and the fall in low, whichever is larger and positive."""
    w = series_window(keys, time)
    up = F.col("high") - F.lag("high").over(w)
    down = F.lag("low").over(w) - F.col("low")
    return {
        "plus_dm": F.when((up > down) & (up > 0), up).otherwise(F.lit(0.0)),
        "minus_dm": F.when((down > up) & (down > 0), down).otherwise(F.lit(0.0)),
    }


def rate_of_change_col(period: int, keys: Sequence[str] = ("symbol",), time: str = "ts") -> Column:
    """Percent change of close over ``period`` bars."""
    past = F.lag("close", period).over(series_window(keys, time))
    return (safe_div(F.col("close"), past) - F.lit(1.0)) * F.lit(100.0)


def sma_cols(s: IndicatorSettings = DEFAULTS, keys=("symbol",), time="ts") -> dict[str, Column]:
    w = series_window(keys, time)
    return {f"sma{n}": rolling(F.avg, "close", n, w) for n in s.sma_windows}


def bollinger_cols(s: IndicatorSettings = DEFAULTS, keys=("symbol",), time="ts") -> dict[str, Column]:
    w = series_window(keys, time)
    mid = rolling(F.avg, "close", s.bb_window, w)
    sd = rolling(F.stddev_samp, "close", s.bb_window, w)
    return {
        "bb_middle": mid,
        "bb_upper": mid + F.lit(s.bb_num_std) * sd,
        "bb_lower": mid - F.lit(s.bb_num_std) * sd,
    }


def historical_volatility_col(s: IndicatorSettings = DEFAULTS, keys=("symbol",), time="ts",
                              log_return: str = "log_return") -> Column:
    """Rolling sample deviation of log returns, annualised; a fraction.

    Reads an existing ``log_return`` column: Spark cannot nest one window
    function inside another's frame.
    """
    w = series_window(keys, time)
    return rolling(F.stddev_samp, log_return, s.hv_window, w) * F.lit(float(s.periods_per_year) ** 0.5)


def rolling_stat_cols(s: IndicatorSettings = DEFAULTS, keys=("symbol",), time="ts",
                      daily_return: str = "daily_return") -> dict[str, Column]:
    """Rolling mean and deviation of close, and rolling deviation of an existing return column."""
    w = series_window(keys, time)
    n = s.rolling_window
    r = daily_return
    return {
        f"rolling_mean_{n}": rolling(F.avg, "close", n, w),
        f"rolling_std_{n}": rolling(F.stddev_samp, "close", n, w),
        f"rolling_volatility_{n}": rolling(F.stddev_samp, r, n, w),
    }
