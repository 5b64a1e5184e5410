"""Checks and calendars of a trade feed: hours open for trading, bad prices, delays.

All of it runs on symbols cut into UTC hours, or on counts, so a symbol or venue
that carries much of the feed is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barforge.functions.columns import series_window, utc_date, utc_start
from barforge.operators.bars import dedup_trades, tick_bars
from barforge.operators.stats import exact_quantiles


def open_hours(sessions: DataFrame) -> DataFrame:
    """``symbol``, ``hour`` and ``open_venues``: every UTC hour touched by a session, with its distinct venues."""
    first = F.unix_seconds(utc_start("opens_at", "hour"))
    last = F.unix_seconds(utc_start(F.timestamp_micros(F.unix_micros("closes_at") - 1), "hour"))
    hour = F.explode(F.transform(F.sequence(first, last, F.lit(3600).cast("long")), F.timestamp_seconds))
    return (sessions.where(F.col("opens_at") < F.col("closes_at")).select("symbol", hour.alias("hour"), "venue").distinct()
            .groupBy("symbol", "hour").agg(F.count("venue").alias("open_venues")))


def trading_hours(ticks: DataFrame, sessions: DataFrame) -> DataFrame:
    """Every hour in which a symbol could trade or did, with its trades and the last price known at its end.

    ``status`` is ``traded``, ``quiet`` (open, but no trade) or ``off_session`` (trades while
    every venue was closed). A symbol's hours are bounded by its time span, not by its trades.
    """
    traded = tick_bars(dedup_trades(ticks)).select("symbol", F.col("bucket_start").alias("hour"), "trades", "close")
    hours = open_hours(sessions).join(traded, ["symbol", "hour"], "full")
    open_venues, trades = (F.coalesce(c, F.lit(0).cast("long")) for c in ("open_venues", "trades"))
    so_far = series_window(time="hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hours.select(
        "symbol", "hour", open_venues.alias("open_venues"), trades.alias("trades"),
        F.when(trades == 0, "quiet").when(open_venues > 0, "traded").otherwise("off_session").alias("status"),
        F.last("close", ignorenulls=True).over(so_far).alias("last_price"))


OUTLIER_FACTOR = 5


def bad_trades(ticks: DataFrame, factor: float = OUTLIER_FACTOR, partitions: int | None = None) -> DataFrame:
    """Trades whose price is no price (``invalid``) or far off the trades around it (``outlier``).

    A trade is compared with the nearest trades before and after it, in (ts, trade_id)
    order, that have a price above 0. It is an outlier if its price is more than
    ``factor`` times the larger of both or less than that part of the smaller.

    Neighbours are looked up within a symbol's hour. Those of an hour's first and last trades
    come from the nearest hours that have any, found in a table of one row for each hour.
    The hours are dealt over ``partitions`` tasks, or as many as the session is set to.
    """
    hour = ["symbol", "hour"]
    dealt = [partitions, *hour] if partitions else hour
    trades = (ticks.select("trade_id", "symbol", "ts", "price", utc_start("ts", "hour").alias("hour"))
              .repartition(*dealt).distinct())
    usable = (F.col("price") > 0) & ~F.isnan("price")
    trades = trades.withColumn("valid", F.when(usable, F.col("price")))
    order = F.when(usable, F.struct("ts", "trade_id"))
    ends = trades.groupBy(*hour).agg(F.min_by("price", order).alias("first"), F.max_by("price", order).alias("last"))
    hours = "ignore nulls over (partition by symbol order by hour)"
    ends = ends.select(*hour, F.expr(f"lag(last) {hours}").alias("before"), F.expr(f"lead(first) {hours}").alias("after"))
    within = "ignore nulls over (partition by symbol, hour order by ts, trade_id)"
    placed = trades.select("*", F.expr(f"lag(valid) {within}").alias("left"), F.expr(f"lead(valid) {within}").alias("right"))
    previous, following = F.col("previous_price"), F.col("next_price")
    outlier = previous.isNotNull() & following.isNotNull() & (
        (F.col("price") > factor * F.greatest(previous, following))
        | (F.col("price") < F.least(previous, following) / factor))
    return (placed.join(ends, hour).withColumns({"previous_price": F.coalesce("left", "before"),
                                                 "next_price": F.coalesce("right", "after")})
            .withColumn("reason", F.when(F.col("valid").isNull(), "invalid").when(outlier, "outlier"))
            .where(F.col("reason").isNotNull())
            .select("trade_id", "symbol", "ts", "price", "previous_price", "next_price", "reason"))


def feed_delays(ticks: DataFrame) -> DataFrame:
    """Reports, trades and the delay of arrival in seconds, per venue and UTC day of the trade.

    ``delay_p50`` and ``delay_p99`` are delays that occur. A trade counts once in them,
    however often it was reported. Trades without a venue form a group of their own.
    """
    group = ["venue", "day"]
    delay = F.unix_micros("received_at") - F.unix_micros("ts")
    trades = (ticks.groupBy("venue", utc_date("ts").alias("day"), "trade_id", delay.alias("delay"))
              .agg(F.count(F.lit(1)).alias("reports")))
    delays = trades.groupBy(*group, "delay").agg(F.count(F.lit(1)).alias("n"), F.sum("reports").alias("reports"))
    second = F.floor(F.col("delay") / 1_000_000)
    found = exact_quantiles(delays, group, "delay", second, {"delay_p50": 50, "delay_p99": 99})
    totals = delays.groupBy(*group).agg(F.sum("reports").alias("reports"), F.sum("n").alias("trades"),
                                        F.max("delay").alias("delay_max"))
    seconds = [(F.col(c) / 1e6).alias(c) for c in ("delay_p50", "delay_p99", "delay_max")]
    return totals.join(found.withColumnsRenamed({c: f"_{c}" for c in group}),
                       [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group]).select(*group, "reports", "trades", *seconds)
