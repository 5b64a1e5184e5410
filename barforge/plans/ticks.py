"""Jobs over the trade feed and the shared event log, and bar resampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.functions.columns import utc_date
from barforge.operators import bars as B
from barforge.operators import indicators as I
from barforge.operators import trades as TR
from barforge.operators.long_series import trade_price_ema
from barforge.operators.stats import approx_quantiles
from barforge.plans.indicators import _bars
from barforge.plans.layers import layer_path, publish_layer
from barforge.sources.tables import partitions_of, read_sessions, read_table, read_ticks


def tick_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.multi_interval_tick_bars(read_ticks(spark, tables_dir))


def hourly_trade_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly bars of the de-duplicated trade feed, one per symbol and traded hour."""
    return B.tick_bars(B.dedup_trades(read_ticks(spark, tables_dir)), "hour")


def tick_hourly_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All indicators over hourly trade bars; hours without trades are not filled in."""
    hourly = hourly_trade_bars(spark, tables_dir).select(
        "symbol", F.col("bucket_start").alias("ts"), "open", "high", "low", "close", "volume")
    return I.all_indicators(hourly)


def tick_price_ema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EMA 20, 50 and 200 of each symbol's trade prices over every trade, counted once.

    Trades are ordered by (ts, trade_id), however late they arrived. The
    averages are exact; the series is processed in UTC-hour blocks, so a
    symbol with a large share of the trades is spread over many tasks.
    """
    trades = B.dedup_trades(read_ticks(spark, tables_dir), ("symbol", "ts", "trade_id", "price"))
    return trade_price_ema(trades)


def approx_tick_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    trades = B.dedup_trades(read_ticks(spark, tables_dir)).withColumn("day", utc_date("ts"))
    return approx_quantiles(trades, "price", (0.05, 0.5, 0.95), ("p05", "p50", "p95"), ("symbol", "day"))


def weekly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.weekly_bars(_bars(spark, tables_dir))


def event_hourly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.event_bars(read_table(spark, tables_dir, "events"))


def trading_hour_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.trading_hours(read_ticks(spark, tables_dir), read_sessions(spark, tables_dir))


def quarantine_bad_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store trades that would spoil bars, with the reason, in the quarantine table."""
    ticks = read_ticks(spark, tables_dir)
    return publish_layer(TR.bad_trades(ticks, partitions=partitions_of(ticks)),
                         layer_path(spark, tables_dir, "quarantine_bad_trades", "quarantine"), sort_by=("symbol", "ts"))


def trade_feed_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.feed_delays(read_ticks(spark, tables_dir))
