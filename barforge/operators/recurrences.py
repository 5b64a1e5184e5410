"""Recursive indicators: exponential smoothers and the SuperTrend ratchet.

Spark has no exponential-smoothing window function, and a SuperTrend band
depends on the previous band, so these run in one grouped-map kernel per
series (``applyInPandas``). The kernel gets a bar series (one row per bar, so
its length is bounded by the time span over the bar interval, not by trade
volume), computes every requested recurrence in one pass over NumPy arrays,
and returns the input columns with the new ones appended.

Plan rule: run every native window first and this kernel last. A window after
the kernel would need a second exchange and sort; before it, the kernel reuses
the window's partitioning and order.

Smoother semantics, ``ewm(x, a, m)``: it starts at the first non-NULL ``x``
and then follows ``y = (1 - a) * y_prev + a * x``. After ``k`` NULL inputs the
next update is ``y = (q * y_prev + a * x) / (q + a)`` with ``q = (1 - a)^(k + 1)``,
a NULL input keeps ``y``, and ``y`` is shown only once ``m`` non-NULL inputs
have been seen. This is pandas' ``ewm(alpha=a, adjust=False, min_periods=m)``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barforge.config import DEFAULTS, IndicatorSettings

BULLISH = "Bullish"
BEARISH = "Bearish"

# Recurrence groups a caller can ask for.
EMA = "ema"
RSI = "rsi"
MACD = "macd"
ATR = "atr"
DIRECTIONAL_INDEX = "directional_index"
ADX = "adx"
SUPERTREND = "supertrend"
SUPERTREND_COMPAT = "supertrend_compat"
# Label changes of the SuperTrend computed in the same call.
FLIPS = "flips"
GROUPS = (EMA, RSI, MACD, ATR, DIRECTIONAL_INDEX, ADX, SUPERTREND, SUPERTREND_COMPAT, FLIPS)


def output_columns(groups: Iterable[str], s: IndicatorSettings = DEFAULTS) -> list[tuple[str, T.DataType]]:
    """Names and types of the columns each recurrence group adds, in order."""
    dbl = T.DoubleType()
    cols: list[tuple[str, T.DataType]] = []
    for g in groups:
        if g == EMA:
            cols += [(f"ema{n}", dbl) for n in s.ema_spans]
        elif g == RSI:
            cols.append((f"rsi{s.rsi_period}", dbl))
        elif g == MACD:
            cols += [("macd", dbl), ("signal", dbl), ("macd_histogram", dbl)]
        elif g == ATR:
            cols.append((f"atr{s.atr_period}", dbl))
        elif g == DIRECTIONAL_INDEX:
            cols += [("plus_di", dbl), ("minus_di", dbl), ("dx", dbl)]
        elif g == ADX:
            cols.append(("adx", dbl))
        elif g in (SUPERTREND, SUPERTREND_COMPAT):
            cols.append(("supertrend", T.StringType()))
        elif g == FLIPS:
            cols += [("previous_label", T.StringType()), ("bars_since", T.IntegerType())]
        else:
            raise ValueError(f"unknown recurrence group {g!r}; expected one of {GROUPS}")
    return cols


def ewm(x: np.ndarray, alpha: float, min_periods: int) -> np.ndarray:
    """Exponential smoother seeded with the first observation (see module notes)."""
    return (pd.Series(x, dtype="float64")
            .ewm(alpha=alpha, adjust=False, min_periods=min_periods, ignore_na=False)
            .mean().to_numpy())


def ema_span(x: np.ndarray, span: int) -> np.ndarray:
    """EMA with ``a = 2 / (span + 1)``, shown from the first bar."""
    return ewm(x, 2.0 / (span + 1.0), 0)


def _ratio(num: np.ndarray, den: np.ndarray) -> np.ndarray:
    """``num / den`` with NaN where the divisor is zero or missing."""
    out = np.full(num.shape, np.nan)
    ok = np.isfinite(den) & (den != 0) & np.isfinite(num)
    np.divide(num, den, out=out, where=ok)
    return out


def _previous(x: np.ndarray) -> np.ndarray:
    out = np.empty_like(x)
    if len(x):
        out[0] = np.nan
        out[1:] = x[:-1]
    return out


def true_range(high: np.ndarray, low: np.ndarray, close: np.ndarray) -> np.ndarray:
    """Range widened by the gap from the previous close; ``high - low`` on the first bar."""
    pc = _previous(close)
    return np.fmax(high - low, np.fmax(np.abs(high - pc), np.abs(low - pc)))


def wilder_atr(high, low, close, period: int) -> np.ndarray:
    return ewm(true_range(high, low, close), 1.0 / period, period)


def rsi(close: np.ndarray, period: int) -> np.ndarray:
    """``100 * G / (G + L)`` over Wilder-smoothed gains and losses, seeded at the first change."""
    d = close - _previous(close)
    gain = np.where(np.isnan(d), np.nan, np.maximum(d, 0.0))
    loss = np.where(np.isnan(d), np.nan, np.maximum(-d, 0.0))
    g = ewm(gain, 1.0 / period, period)
    lo = ewm(loss, 1.0 / period, period)
    return 100.0 * _ratio(g, g + lo)


def directional_index(high, low, close, period: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """+DI, -DI and DX over ``period`` bars."""
    up = high - _previous(high)
    down = _previous(low) - low
    with np.errstate(invalid="ignore"):
        plus_dm = np.where((up > down) & (up > 0), up, 0.0)
        minus_dm = np.where((down > up) & (down > 0), down, 0.0)
    atr = wilder_atr(high, low, close, period)
    plus_di = 100.0 * _ratio(ewm(plus_dm, 1.0 / period, period), atr)
    minus_di = 100.0 * _ratio(ewm(minus_dm, 1.0 / period, period), atr)
    dx = 100.0 * _ratio(np.abs(plus_di - minus_di), plus_di + minus_di)
    return plus_di, minus_di, dx


def supertrend(high, low, close, period: int, multiplier: float) -> np.ndarray:
    """SuperTrend label per bar, bands seeded at the first bar that has an ATR.

    Bars up to and including the seed are ``Bullish``. Afterwards the final
    upper band ratchets down (and the lower one up) unless the previous close
    broke through it, and the label flips when the close crosses the
    *previous* bar's band.
    """
    n = len(close)
    labels = np.full(n, BULLISH, dtype=object)
    atr = wilder_atr(high, low, close, period)
    mid = (high + low) / 2.0
    upper = (mid + multiplier * atr).tolist()
    lower = (mid - multiplier * atr).tolist()
    closes = close.tolist()
    seeded = np.flatnonzero(~np.isnan(atr))
    if not len(seeded):
        return labels
    i0 = int(seeded[0])
    fu, fl, label = upper[i0], lower[i0], BULLISH
    for t in range(i0 + 1, n):
        u, lo, c, pc = upper[t], lower[t], closes[t], closes[t - 1]
        new_fu = u if (u < fu or pc > fu) else fu
        new_fl = lo if (lo > fl or pc < fl) else fl
        if c > fu:
            label = BULLISH
        elif c < fl:
            label = BEARISH
        labels[t] = label
        fu, fl = new_fu, new_fl
    return labels


def compute(pdf: pd.DataFrame, groups: Sequence[str], s: IndicatorSettings, time: str) -> pd.DataFrame:
    """Add the requested recurrence columns to one series (pandas, any row order)."""
    if not pdf[time].is_monotonic_increasing:
        pdf = pdf.sort_values(time, kind="stable")
    pdf = pdf.reset_index(drop=True)
    close = pdf["close"].to_numpy(dtype="float64", na_value=np.nan)
    need_hl = any(g in (ATR, DIRECTIONAL_INDEX, ADX, SUPERTREND) for g in groups)
    if need_hl:
        high = pdf["high"].to_numpy(dtype="float64", na_value=np.nan)
        low = pdf["low"].to_numpy(dtype="float64", na_value=np.nan)
    new: dict[str, object] = {}
    dmi = None
    for g in groups:
        if g == EMA:
            for n in s.ema_spans:
                new[f"ema{n}"] = ema_span(close, n)
        elif g == RSI:
            new[f"rsi{s.rsi_period}"] = rsi(close, s.rsi_period)
        elif g == MACD:
            line = ema_span(close, s.macd_fast) - ema_span(close, s.macd_slow)
            sig = ema_span(line, s.macd_signal)
            new["macd"], new["signal"], new["macd_histogram"] = line, sig, line - sig
        elif g == ATR:
            new[f"atr{s.atr_period}"] = wilder_atr(high, low, close, s.atr_period)
        elif g in (DIRECTIONAL_INDEX, ADX):
            if dmi is None:
                dmi = directional_index(high, low, close, s.adx_period)
            if g == DIRECTIONAL_INDEX:
                new["plus_di"], new["minus_di"], new["dx"] = dmi
            else:
                new["adx"] = ewm(dmi[2], 1.0 / s.adx_period, s.adx_period)
        elif g == SUPERTREND:
            new["supertrend"] = supertrend(high, low, close, s.supertrend_period, s.supertrend_multiplier)
        elif g == SUPERTREND_COMPAT:
            new["supertrend"] = np.full(len(close), BULLISH, dtype=object)
        elif g == FLIPS:
            new["previous_label"], new["bars_since"] = label_flips(new["supertrend"])
    return pdf.assign(**new)


def label_flips(labels: np.ndarray) -> tuple[np.ndarray, pd.Series]:
    """Previous label of every bar, and at each label change the bars since the previous one.

    The first change counts from the series' first bar. ``bars_since`` is
    missing on bars that do not change label.
    """
    n = len(labels)
    prev = np.empty(n, dtype=object)
    if n:
        prev[0] = None
        prev[1:] = labels[:-1]
    changed = np.zeros(n, dtype=bool)
    if n > 1:
        changed[1:] = labels[1:] != labels[:-1]
    idx = np.flatnonzero(changed)
    since = pd.Series(pd.array([None] * n, dtype="Int32"))
    if len(idx):
        starts = np.concatenate(([0], idx[:-1]))
        since.iloc[idx] = (idx - starts).astype("int32")
    return prev, since


def add_recurrences(df: DataFrame, groups: Sequence[str], s: IndicatorSettings = DEFAULTS,
                    keys: Sequence[str] = ("symbol",), time: str = "ts") -> DataFrame:
    """Append the recurrence columns of ``groups`` to every bar, per series.

    Needs ``close`` (and ``high``, ``low`` for ATR, DI, ADX and SuperTrend).
    All input columns pass through. Undefined values come back as NULL.
    """
    groups = list(dict.fromkeys(groups))
    added = output_columns(groups, s)
    schema = T.StructType(list(df.schema.fields) + [T.StructField(n, t) for n, t in added])
    names = [f.name for f in schema.fields]

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        return compute(pdf, groups, s, time)[names]

    out = df.groupBy(*keys).applyInPandas(kernel, schema)
    doubles = {n: F.nanvl(F.col(n), F.lit(None).cast("double")) for n, t in added
               if isinstance(t, T.DoubleType)}
    return out.withColumns(doubles) if doubles else out
