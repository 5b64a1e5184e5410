"""Default parameters of every indicator, statistic and report.

All operators take an ``IndicatorSettings`` (or use ``DEFAULTS``) so that a
change of window or threshold is made in one place. Column names that carry a
window size (``sma20``, ``rsi14``) are derived from these values.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class IndicatorSettings:
    # Moving averages: simple windows and exponential spans, in bars.
    sma_windows: tuple[int, ...] = (20, 50)
    ema_spans: tuple[int, ...] = (20, 50, 200)
    # Momentum.
    rsi_period: int = 14
    macd_fast: int = 12
    macd_slow: int = 26
    macd_signal: int = 9
    roc_period: int = 10
    # Volatility.
    atr_period: int = 14
    bb_window: int = 20
    bb_num_std: float = 2.0
    hv_window: int = 20
    periods_per_year: int = 252
    rolling_window: int = 20
    # Trend.
    adx_period: int = 14
    supertrend_period: int = 10
    supertrend_multiplier: float = 3.0
    # Whole-period trend label: a move beyond +/- this many percent.
    trend_threshold_pct: float = 5.0
    # Presentation.
    histogram_bins: int = 80
    latest_rows: int = 250
    earliest_rows: int = 5


DEFAULTS = IndicatorSettings()
