"""Latest hourly indicator values per symbol, resumed from stored state.

Hourly bars stay open to late trades for the feed's lateness bound; older
bars are final. For every symbol the job stores the recurrence state as of
its last final bar. A micro-batch re-runs the recurrences only over the open
tail of the touched symbols, starting from that state, emits each symbol's
newest values and moves the state forward over bars that have become final.
A restarted job reads the stored state, so history is never recomputed.

The recurrences follow the same definitions as the batch kernel: EMA of
close, RSI and ATR by Wilder smoothing seeded with the first value, and the
SuperTrend ratchet seeded at the first bar with an ATR.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barforge.config import DEFAULTS, IndicatorSettings
from barforge.operators.recurrences import BEARISH, BULLISH
from barforge.streaming.sinks import KeyedTable

STATE_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("frozen_ts", T.TimestampType()),
    T.StructField("bars", T.LongType()),
    T.StructField("prev_close", T.DoubleType()),
    T.StructField("ema", T.DoubleType()),
    T.StructField("gain", T.DoubleType()),
    T.StructField("loss", T.DoubleType()),
    T.StructField("atr", T.DoubleType()),
    T.StructField("atr_st", T.DoubleType()),
    T.StructField("band_up", T.DoubleType()),
    T.StructField("band_down", T.DoubleType()),
    T.StructField("label", T.StringType()),
])
STATE_FIELDS = [f.name for f in STATE_SCHEMA.fields if f.name not in ("symbol", "frozen_ts")]

LATEST_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("ema20", T.DoubleType()),
    T.StructField("rsi14", T.DoubleType()),
    T.StructField("atr14", T.DoubleType()),
    T.StructField("supertrend", T.StringType()),
])


def _smooth(y: float, x: float, a: float) -> float:
    # Same arithmetic as the batch smoother, so both give identical values.
    return ((1.0 - a) * y + a * x) / ((1.0 - a) + a)


def fresh_state() -> dict:
    return {"bars": 0, "prev_close": None, "ema": None, "gain": None, "loss": None, "atr": None,
            "atr_st": None, "band_up": None, "band_down": None, "label": BULLISH}


def step(st: dict, high: float, low: float, close: float, s: IndicatorSettings = DEFAULTS) -> dict:
    """Consume one bar; return the bar's indicator values. ``st`` is updated in place."""
    a_ema = 2.0 / (s.ema_spans[0] + 1.0)
    a_rsi, a_atr, a_st = 1.0 / s.rsi_period, 1.0 / s.atr_period, 1.0 / s.supertrend_period
    pc = st["prev_close"]
    if st["bars"] == 0:
        st["ema"] = close
        tr = high - low
        st["atr"], st["atr_st"] = tr, tr
    else:
        st["ema"] = _smooth(st["ema"], close, a_ema)
        d = close - pc
        gain, loss = max(d, 0.0), max(-d, 0.0)
        if st["gain"] is None:
            st["gain"], st["loss"] = gain, loss
        else:
            st["gain"] = _smooth(st["gain"], gain, a_rsi)
            st["loss"] = _smooth(st["loss"], loss, a_rsi)
        tr = max(high - low, abs(high - pc), abs(low - pc))
        st["atr"] = _smooth(st["atr"], tr, a_atr)
        st["atr_st"] = _smooth(st["atr_st"], tr, a_st)
    st["bars"] += 1
    changes = st["bars"] - 1
    g, lo = st["gain"], st["loss"]
    rsi = 100.0 * g / (g + lo) if changes >= s.rsi_period and g is not None and g + lo > 0 else None
    atr = st["atr"] if st["bars"] >= s.atr_period else None
    mid = (high + low) / 2.0
    up = mid + s.supertrend_multiplier * st["atr_st"]
    down = mid - s.supertrend_multiplier * st["atr_st"]
    if st["band_up"] is None:
        if st["bars"] >= s.supertrend_period:
            st["band_up"], st["band_down"] = up, down
        st["label"] = BULLISH
    else:
        fu, fl = st["band_up"], st["band_down"]
        if close > fu:
            st["label"] = BULLISH
        elif close < fl:
            st["label"] = BEARISH
        st["band_up"] = up if (up < fu or pc > fu) else fu
        st["band_down"] = down if (down > fl or pc < fl) else fl
    st["prev_close"] = close
    return {"close": close, "ema20": st["ema"], "rsi14": rsi, "atr14": atr, "supertrend": st["label"]}


def _none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NaT else v


def advance(pdf: pd.DataFrame, s: IndicatorSettings = DEFAULTS) -> pd.DataFrame:
    """One symbol: resume from its stored state, run the open bars, move the state forward.

    Rows are the open bars (``ts``, ``high``, ``low``, ``close``), each carrying
    the stored state columns (NULL for a new symbol) and ``freeze_before``.
    Returns one row: the newest values and the new state.
    """
    pdf = pdf.sort_values("ts", kind="stable")
    first = pdf.iloc[0]
    if pd.isna(first["bars"]):
        st = fresh_state()
        frozen_ts = None
    else:
        st = {k: _none(first[k]) for k in STATE_FIELDS}
        st["bars"] = int(st["bars"])
        frozen_ts = _none(first["frozen_ts"])
    freeze_before = first["freeze_before"]
    frozen_state, latest = dict(st), None
    for ts, h, lo, c in zip(pdf["ts"], pdf["high"], pdf["low"], pdf["close"]):
        latest = step(st, float(h), float(lo), float(c), s)
        latest["ts"] = ts
        if ts < freeze_before:
            frozen_state, frozen_ts = dict(st), ts
    row = {"symbol": first["symbol"], **{f"latest_{k}": v for k, v in latest.items()},
           "frozen_ts": frozen_ts, **frozen_state}
    return pd.DataFrame([row])


ADVANCE_SCHEMA = T.StructType(
    [T.StructField("symbol", T.StringType())]
    + [T.StructField(f"latest_{f.name}", f.dataType) for f in LATEST_SCHEMA.fields if f.name != "symbol"]
    + [f for f in STATE_SCHEMA.fields if f.name != "symbol"])


class IndicatorStateUpdater:
    """``foreachBatch`` handler: store bar updates, then refresh state and latest values."""

    def __init__(self, root: str, lateness: dt.timedelta, s: IndicatorSettings = DEFAULTS):
        self.bars = KeyedTable(f"{root}/hourly_bars", ["symbol", "bucket_start"])
        self.state = KeyedTable(f"{root}/state", ["symbol"])
        self.latest = KeyedTable(f"{root}/latest", ["symbol"])
        # One row per batch: the newest bar time seen so far.
        self.progress = KeyedTable(f"{root}/progress", ["feed"])
        self.lateness = lateness
        self.settings = s

    def _newest(self, spark: SparkSession, updates: DataFrame, batch_id: int):
        newest = updates.agg(F.max("bucket_start")).first()[0]
        if self.progress.exists(spark):
            prior = self.progress.rows(spark, before=batch_id).agg(F.max("newest")).first()[0]
            if prior is not None and (newest is None or prior > newest):
                newest = prior
        self.progress.write_batch(
            spark.createDataFrame([("trades", newest)], "feed string, newest timestamp"), batch_id)
        return newest

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        self.bars.write_batch(updates, batch_id)
        # Read the stored batch back rather than re-running the stateful plan.
        updates = self.bars.batch(spark, batch_id)
        newest = self._newest(spark, updates, batch_id)
        freeze_before = newest - self.lateness - dt.timedelta(hours=1)
        touched = updates.select("symbol").distinct()
        if self.state.exists(spark) and self.state.rows(spark, before=batch_id).limit(1).count():
            state = self.state.winners(self.state.rows(spark, before=batch_id).join(touched, "symbol", "left_semi"))
        else:
            state = spark.createDataFrame([], STATE_SCHEMA)
        # Only the touched symbols' bars after their frozen point are read.
        open_rows = (self.bars.rows(spark).join(touched, "symbol", "left_semi")
                     .join(state.select("symbol", "frozen_ts"), "symbol", "left")
                     .where(F.col("frozen_ts").isNull() | (F.col("bucket_start") > F.col("frozen_ts")))
                     .drop("frozen_ts"))
        tail = (self.bars.winners(open_rows).join(state, "symbol", "left")
                .select("symbol", F.col("bucket_start").alias("ts"), "high", "low", "close",
                        *[c for c in state.columns if c != "symbol"])
                .withColumn("freeze_before", F.lit(freeze_before).cast("timestamp")))
        s = self.settings
        out = tail.groupBy("symbol").applyInPandas(lambda p: advance(p, s), ADVANCE_SCHEMA)
        out = out.checkpoint(eager=True)
        self.latest.write_batch(out.select("symbol", *[F.col(f"latest_{c}").alias(c) for c in
                                                        [f.name for f in LATEST_SCHEMA.fields][1:]]), batch_id)
        self.state.write_batch(out.select(*[f.name for f in STATE_SCHEMA.fields]), batch_id)


def latest_indicators(spark: SparkSession, root: str) -> DataFrame:
    return KeyedTable(f"{root}/latest", ["symbol"]).current(spark).select(
        *[f.name for f in LATEST_SCHEMA.fields])
