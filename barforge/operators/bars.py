"""Building price bars: ticks to time buckets, and daily bars to coarser ones.

A bar is a grouped aggregate: open and close are the prices of the first and
last observation by an explicit order key (``min_by`` / ``max_by`` over a
struct, never arrival order), high and low are extremes, volume is a sum.
All of these combine partially before the shuffle, so a symbol carrying a
large share of the trades is pre-aggregated on every mapper.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.functions.columns import utc_start

# Bar interval name -> unit. Weeks start on Monday.
INTERVAL_UNITS = {"1h": "hour", "1d": "day", "1wk": "week"}


def ohlc_aggs(price: str, order: Sequence[str | Column], volume: Column | None,
              count_name: str | None = "trades") -> list[Column]:
    key = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    aggs = [F.min_by(price, key).alias("open"), F.max(price).alias("high"),
            F.min(price).alias("low"), F.max_by(price, key).alias("close")]
    if volume is not None:
        aggs.append(volume.alias("volume"))
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    return aggs


TRADE_FIELDS = ("trade_id", "symbol", "ts", "price", "size")


def dedup_trades(ticks: DataFrame, columns=TRADE_FIELDS) -> DataFrame:
    """One row per trade; repeated reports of a trade are identical rows.

    A plain ``distinct`` over the trade's own fields groups on keys only, so
    it runs as a hash aggregate that combines repeats before the shuffle.
    """
    return ticks.select(*columns).distinct()


def tick_bars(trades: DataFrame, unit: str = "hour", keys: Sequence[str] = ("symbol",),
              time: str = "ts", price: str = "price", size: str = "size",
              trade_key: str = "trade_id") -> DataFrame:
    """Bars of ``unit`` from de-duplicated trades; ``bucket_start`` is the unit's start.

    Ties in time are broken by the trade id. Missing sizes count as 0.
    """
    bucket = utc_start(time, unit).alias("bucket_start")
    vol = F.sum(F.coalesce(F.col(size), F.lit(0))).cast("long")
    return (trades.groupBy(*keys, bucket)
            .agg(*ohlc_aggs(price, [time, trade_key], vol, "trades")))


def multi_interval_tick_bars(ticks: DataFrame, intervals: Sequence[str] = ("1h", "1d", "1wk"),
                             keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Hourly, daily and weekly bars of a trade feed, each trade counted once.

    Trades are aggregated to hours once. Each hourly bar is then copied into
    the bucket of every requested interval and one more aggregate builds all
    intervals together, so no step reads the trades twice. Volume and trade
    counts agree across intervals by construction.
    """
    hourly = tick_bars(dedup_trades(ticks), "hour", keys)
    buckets = F.array(*[F.struct(F.lit(name).alias("interval"),
                                 utc_start("bucket_start", INTERVAL_UNITS[name]).alias("bucket"))
                        for name in intervals])
    spread = hourly.select(*keys, F.col("bucket_start").alias("hour"), "open", "high", "low", "close",
                           "volume", "trades", F.inline(buckets))
    return (spread.groupBy("interval", *keys, F.col("bucket").alias("bucket_start"))
            .agg(F.min_by("open", "hour").alias("open"), F.max("high").alias("high"),
                 F.min("low").alias("low"), F.max_by("close", "hour").alias("close"),
                 F.sum("volume").cast("long").alias("volume"), F.sum("trades").cast("long").alias("trades")))


def weekly_bars(daily: DataFrame, keys: Sequence[str] = ("symbol",), time: str = "ts") -> DataFrame:
    """Monday-to-Sunday bars from daily bars; ``week_start`` is that Monday at midnight."""
    return _coarser_bars(daily, "week", keys, time, "week_start")


def _coarser_bars(daily: DataFrame, unit: str, keys: Sequence[str], time: str, out_time: str) -> DataFrame:
    """Bars of each week or month with the number of daily bars in it; days have no time zone."""
    start = F.trunc(F.col(time).cast("date"), unit).cast("timestamp_ntz").alias(out_time)
    return (daily.groupBy(*keys, start)
            .agg(F.min_by("open", time).alias("open"), F.max("high").alias("high"),
                 F.min("low").alias("low"), F.max_by("close", time).alias("close"),
                 F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("bars")))


# Intervals that daily bars can be resampled to.
DAILY_UNITS = {"1d": None, "1wk": "week", "1mo": "month"}


def check_interval(interval: str) -> None:
    if interval not in DAILY_UNITS:
        raise ValueError(f"daily bars cannot give bars of {interval}; known: {', '.join(DAILY_UNITS)}")


def resample_bars(daily: DataFrame, interval: str, keys: Sequence[str] = ("symbol",), time: str = "ts") -> DataFrame:
    """Daily bars as they are (``1d``) or as weekly or monthly bars (``1wk``, ``1mo``) with the same columns."""
    check_interval(interval)
    unit = DAILY_UNITS[interval]
    columns = (*keys, time, "open", "high", "low", "close", "volume")
    return (daily if unit is None else _coarser_bars(daily, unit, keys, time, time)).select(*columns)


def event_bars(events: DataFrame, unit: str = "hour", key: str = "event_type", time: str = "ts",
               value: str = "value", order_key: str = "event_id", out_time: str = "hour") -> DataFrame:
    """Bars of any event log, keyed by ``key``, with the event value as price.

    Rows missing the time, key or value are skipped; repeated ids all count.
    Open and close are ordered by (time, id), and rows tied on both resolve
    to the smallest value for open and the largest for close.
    """
    rows = events.where(F.col(time).isNotNull() & F.col(key).isNotNull() & F.col(value).isNotNull())
    bucket = F.date_trunc(unit, F.col(time)).cast("timestamp_ntz").alias(out_time)
    order = F.struct(F.col(time), F.col(order_key), F.col(value))
    return (rows.groupBy(F.col(key).alias("symbol"), bucket)
            .agg(F.min_by(value, order).alias("open"), F.max(value).alias("high"),
                 F.min(value).alias("low"), F.max_by(value, order).alias("close"),
                 F.count(F.lit(1)).alias("volume")))


def walk_bars(ticks: DataFrame, keys: Sequence[str] = ("symbol",), time: str = "ts",
              price: str = "price", order_key: str = "seq") -> DataFrame:
    """Bars of a price series per distinct ``time``: first and last by ``order_key``, tick count as volume."""
    return (ticks.groupBy(*keys, time)
            .agg(F.min_by(price, order_key).alias("open"), F.max(price).alias("high"),
                 F.min(price).alias("low"), F.max_by(price, order_key).alias("close"),
                 F.count(F.lit(1)).alias("volume")))
