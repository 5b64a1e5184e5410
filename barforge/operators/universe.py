"""Whole-universe views: download health, history gaps, symbol leaderboard, trend breadth, asset class indexes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.config import DEFAULTS, IndicatorSettings
from barforge.functions.columns import full_frame, series_window
from barforge.operators.ranking import rank_by
from barforge.operators.stats import annualized_volatility, overall_trend
from barforge.session import shared_dir


def download_audit(downloads: DataFrame, instruments: DataFrame) -> DataFrame:
    """Per requested symbol: outcomes, retries, last success and whether it is a listed symbol.

    Symbols compare exactly, case and spaces included.
    """
    status = F.col("status")
    per_symbol = downloads.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(status == "ok").alias("ok"),
        F.count_if(status == "empty").alias("empty"),
        F.count_if(status == "failed").alias("failed"),
        F.sum(F.col("attempts").cast("long")).alias("total_attempts"),
        F.count_if(F.col("attempts") > 1).alias("retried"),
        F.max(F.when(status == "ok", F.col("requested_at"))).alias("last_ok_at"),
        F.max("requested_at").alias("last_requested_at"))
    listed = instruments.where(F.col("symbol").isNotNull()).select("symbol").distinct() \
        .withColumn("in_instruments", F.lit(True))
    return (per_symbol.join(listed, "symbol", "left")
            .withColumn("in_instruments", F.coalesce(F.col("in_instruments"), F.lit(False))))


def asset_classes(instruments: DataFrame) -> DataFrame:
    """One asset class per exact symbol (the greatest, should a symbol repeat)."""
    return instruments.groupBy("symbol").agg(F.max("asset_class").alias("asset_class"))


def symbol_leaderboard(bars: DataFrame, instruments: DataFrame, s: IndicatorSettings = DEFAULTS) -> DataFrame:
    """Whole-period change and volatility per symbol with their ranks and asset class.

    ``rank_return`` is 1 for the greatest change and ``rank_volatility`` 1 for
    the calmest symbol; ties share a rank.
    """
    trend = overall_trend(bars, s).select("symbol", "pct_change", "trend")
    vol = annualized_volatility(bars, s).select("symbol", "annualized_volatility_pct")
    board = trend.join(vol, "symbol", "full").join(asset_classes(instruments), "symbol", "left")
    # One row per symbol, ranked twice below: materialise it once.
    shared_dir(bars.sparkSession)
    board = board.checkpoint(eager=True)
    board = rank_by(board, "pct_change", "rank_return", descending=True)
    board = rank_by(board, "annualized_volatility_pct", "rank_volatility", descending=False)
    return board.select("symbol", "asset_class", "pct_change", "trend", "annualized_volatility_pct",
                        "rank_return", "rank_volatility")


def trend_breadth(leaderboard: DataFrame) -> DataFrame:
    """Symbols and mean change per (asset class, trend); NULLs form their own groups."""
    return leaderboard.groupBy("asset_class", "trend").agg(
        F.count(F.lit(1)).alias("symbols"), F.avg("pct_change").alias("mean_pct_change"))


def asset_class_index(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """A daily index of every asset class in which all of its symbols weigh the same, 100 before the first return.

    Returns are taken between successive closes above 0. Symbols without an asset class form
    a class of their own. Means are combined before the shuffle; the level runs over one row per
    date.
    """
    priced = bars.where(F.col("close") > 0)
    change = F.col("close") / F.lag("close").over(series_window()) - 1
    returns = priced.select("symbol", "ts", change.alias("r")).where(F.col("r").isNotNull())
    daily = (returns.join(asset_classes(instruments), "symbol", "left").groupBy("asset_class", "ts")
             .agg(F.count("r").alias("members"), F.count_if(F.col("r") > 0).alias("advancers"),
                  F.count_if(F.col("r") < 0).alias("decliners"), F.avg("r").alias("mean_return")))
    level = 100 * F.product(1 + F.col("mean_return")).over(full_frame(("asset_class",)))
    return daily.withColumn("index_level", level)


CRYPTO_SUFFIX = "-X"


def history_gaps(history: DataFrame) -> DataFrame:
    """Days that a symbol's bars skip: every day counts for crypto, Monday to Friday for all others.

    One row for each pair of successive bars with an expected day between them.
    """
    before = F.lag("ts").over(series_window()).cast("date")
    pairs = history.select("symbol", before.alias("last_before"), F.col("ts").cast("date").alias("first_after"))
    start, end = F.date_add("last_before", 1), F.date_sub("first_after", 1)
    every_day = F.endswith("symbol", F.lit(CRYPTO_SUFFIX))
    # Of the days from Monday 1970-01-05 to a day, those before the weekend; weekday 0 is Monday.
    def weekdays_to(day: Column) -> Column:
        days = F.datediff(day, F.lit("1970-01-05").cast("date"))
        return 5 * F.floor(days / 7) + F.least(F.weekday(day) + 1, F.lit(5))

    missing = F.when(every_day, F.datediff(end, start) + 1).otherwise(weekdays_to(end) - weekdays_to(F.col("last_before")))
    first = F.when(every_day | (F.weekday(start) < 5), start).otherwise(F.date_add(start, 7 - F.weekday(start)))
    last = F.when(every_day | (F.weekday(end) < 5), end).otherwise(F.date_sub(end, F.weekday(end) - 4))
    return (pairs.select("symbol", first.alias("first_missing"), last.alias("last_missing"),
                         missing.cast("long").alias("missing_days"), "last_before", "first_after")
            .where(F.col("missing_days") > 0))
