"""Per-series statistics of returns and prices.

Every statistic is a grouped aggregate over ``symbol`` (and a calendar key),
so Spark combines partial results before the shuffle. Exact medians and
quartiles are part of the same aggregate and hold one number per distinct
value of a series; a bar series is bounded by its time span over the bar
interval, however many symbols there are. For values without such a bound, as
single trades, use ``approx_quantiles``. Statistics skip NULL returns, which
are the first bar of each series and bars after a zero close.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.config import DEFAULTS, IndicatorSettings
from barforge.functions.columns import full_frame, month_name_of, safe_div, weekday_index, weekday_name_of
from barforge.operators.windows import with_daily_return

R = "daily_return"


def _r() -> Column:
    return F.col(R)


RETURN_STAT_COLUMNS = ("mean_return", "median_return", "max_return", "min_return", "std_dev", "variance",
                       "skewness", "kurtosis")


def return_stat_aggs() -> list[Column]:
    """Mean, exact median, extremes, sample dispersion and population shape of returns."""
    return [
        F.avg(_r()).alias("mean_return"),
        F.percentile(_r(), F.lit(0.5)).alias("median_return"),
        F.max(_r()).alias("max_return"),
        F.min(_r()).alias("min_return"),
        F.stddev_samp(_r()).alias("std_dev"),
        F.var_samp(_r()).alias("variance"),
        F.skewness(_r()).alias("skewness"),
        F.kurtosis(_r()).alias("kurtosis"),
    ]


def market_stat_aggs() -> list[Column]:
    """Close extremes, mean bar range, and the largest one-bar moves with their dates.

    Ties go to the earliest bar. NULL returns are kept out of the ordering,
    since a struct holding NULL would otherwise sort first.
    """
    has_r = _r().isNotNull()
    return [
        F.max("close").alias("highest_close"),
        F.min("close").alias("lowest_close"),
        F.avg(F.col("high") - F.col("low")).alias("average_daily_range"),
        F.max(_r()).alias("largest_gain_pct"),
        F.min_by("ts", F.when(has_r, F.struct(-_r(), F.col("ts")))).alias("largest_gain_date"),
        F.min(_r()).alias("largest_loss_pct"),
        F.min_by("ts", F.when(has_r, F.struct(_r(), F.col("ts")))).alias("largest_loss_date"),
    ]


def return_stats(bars: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    return with_daily_return(bars, keys).groupBy(*keys).agg(*return_stat_aggs())


def market_stats(bars: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    return with_daily_return(bars, keys).groupBy(*keys).agg(*market_stat_aggs())


def full_analysis(bars: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Return and market statistics in one aggregate pass."""
    return with_daily_return(bars, keys).groupBy(*keys).agg(*return_stat_aggs(), *market_stat_aggs())


def returns_by_year(bars: DataFrame, keys=("symbol",)) -> DataFrame:
    r = with_daily_return(bars, keys)
    return r.groupBy(*keys, F.year("ts").alias("year")).agg(F.avg(_r()).alias("avg_return"))


def returns_by_month(bars: DataFrame, keys=("symbol",)) -> DataFrame:
    """Mean return per calendar month pooled over years; months without bars are absent."""
    r = with_daily_return(bars, keys)
    return (r.groupBy(*keys, F.month("ts").alias("month"))
            .agg(F.avg(_r()).alias("avg_return"))
            .select(*keys, "month", month_name_of("month").alias("month_name"), "avg_return"))


def returns_by_weekday(bars: DataFrame, keys=("symbol",)) -> DataFrame:
    """Mean return per weekday, Monday = 0."""
    r = with_daily_return(bars, keys)
    return (r.groupBy(*keys, weekday_index("ts").alias("weekday"))
            .agg(F.avg(_r()).alias("avg_return"))
            .select(*keys, "weekday", weekday_name_of("weekday").alias("weekday_name"), "avg_return"))


def seasonality(bars: DataFrame, keys=("symbol",)) -> DataFrame:
    """Yearly, monthly and weekday mean returns in one long table.

    Each bar is exploded into its three calendar keys and aggregated once, so
    the three tables cost one shuffle instead of three.
    """
    r = with_daily_return(bars, keys)
    grains = F.array(
        F.struct(F.lit("year").alias("grain"), F.year("ts").alias("ordinal")),
        F.struct(F.lit("month").alias("grain"), F.month("ts").alias("ordinal")),
        F.struct(F.lit("weekday").alias("grain"), weekday_index("ts").alias("ordinal")),
    )
    g = r.select(*keys, F.inline(grains), R)
    out = g.groupBy(*keys, "grain", "ordinal").agg(F.avg(_r()).alias("avg_return"))
    label = (F.when(F.col("grain") == "year", F.col("ordinal").cast("string"))
              .when(F.col("grain") == "month", month_name_of("ordinal"))
              .otherwise(weekday_name_of("ordinal")))
    return out.select(*keys, "grain", "ordinal", label.alias("label"), "avg_return")


def monthly_returns(bars: DataFrame, keys=("symbol",)) -> DataFrame:
    """Compounded percent return per calendar month, empty months inside the span at 0.

    A month's first return reaches back to the previous bar, which may lie in
    an earlier month. The month calendar is built per symbol from its first
    and last month and left-joined; both sides are per-month aggregates.
    """
    r = with_daily_return(bars, keys).withColumn("month_end", F.last_day("ts"))
    per_month = r.groupBy(*keys, "month_end").agg(F.product(F.lit(1.0) + _r()).alias("_growth"))
    span = r.groupBy(*keys).agg(F.min("month_end").alias("_lo"), F.max("month_end").alias("_hi"))
    months = span.select(*keys, F.explode(F.sequence(
        F.trunc("_lo", "month"), F.trunc("_hi", "month"), F.expr("interval 1 month"))).alias("_m"))
    months = months.select(*keys, F.last_day("_m").alias("month_end"))
    out = months.join(per_month, [*keys, "month_end"], "left")
    pct = F.coalesce((F.col("_growth") - F.lit(1.0)) * F.lit(100.0), F.lit(0.0))
    return out.select(*keys, "month_end", pct.alias("monthly_return_pct")) \
        .withColumn("is_gain", F.col("monthly_return_pct") >= 0)


def kpis(bars: DataFrame, keys=("symbol",)) -> DataFrame:
    r = with_daily_return(bars, keys)
    return r.groupBy(*keys).agg(
        F.max_by("close", "ts").alias("latest_price"),
        F.max("close").alias("highest_price"),
        F.min("close").alias("lowest_price"),
        (F.avg(_r()) * F.lit(100.0)).alias("avg_daily_return_pct"),
        F.avg(F.col("high") - F.col("low")).alias("avg_daily_range"))


def trend_label(pct: Column, threshold: float) -> Column:
    """``Uptrend`` above the threshold, ``Downtrend`` below its negative, else sideways."""
    return (F.when(pct > threshold, F.lit("Uptrend"))
             .when(pct < -threshold, F.lit("Downtrend"))
             .when(pct.isNotNull(), F.lit("Sideways / Range-bound")))


def overall_trend(bars: DataFrame, s: IndicatorSettings = DEFAULTS, keys=("symbol",)) -> DataFrame:
    g = bars.groupBy(*keys).agg(F.min_by("close", "ts").alias("first_close"),
                                F.max_by("close", "ts").alias("last_close"))
    pct = safe_div(F.col("last_close") - F.col("first_close"), F.col("first_close")) * F.lit(100.0)
    return (g.withColumn("pct_change", pct)
             .withColumn("trend", trend_label(F.col("pct_change"), s.trend_threshold_pct)))


def annualized_volatility(bars: DataFrame, s: IndicatorSettings = DEFAULTS, keys=("symbol",)) -> DataFrame:
    """Whole-period sample deviation of simple returns, daily and annualised, in percent."""
    r = with_daily_return(bars, keys)
    sd = F.stddev_samp(_r())
    return r.groupBy(*keys).agg(
        (sd * F.lit(100.0)).alias("daily_std_pct"),
        (sd * F.lit(float(s.periods_per_year) ** 0.5 * 100.0)).alias("annualized_volatility_pct"))


def best_worst_month(by_month: DataFrame, keys=("symbol",)) -> DataFrame:
    """Strongest and weakest calendar month by mean return; ties to the earlier month."""
    has = F.col("avg_return").isNotNull()
    pick = F.struct("month_name", "avg_return")
    g = by_month.groupBy(*keys).agg(
        F.min_by(pick, F.when(has, F.struct(-F.col("avg_return"), F.col("month")))).alias("best"),
        F.min_by(pick, F.when(has, F.struct(F.col("avg_return"), F.col("month")))).alias("worst"))
    return g.select(*keys,
                    F.col("best.month_name").alias("strongest_month"),
                    F.col("best.avg_return").alias("strongest_avg_return"),
                    F.col("worst.month_name").alias("weakest_month"),
                    F.col("worst.avg_return").alias("weakest_avg_return"))


def period_coverage(bars: DataFrame, keys=("symbol",)) -> DataFrame:
    return bars.groupBy(*keys).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("bar_count"), F.max_by("close", "ts").alias("latest_close"))


def column_profile(bars: DataFrame, columns: Sequence[str] = ("open", "high", "low", "close", "volume"),
                   keys=("symbol",)) -> DataFrame:
    """Per (symbol, column): count, mean, sample deviation, min, exact quartiles, max."""
    typed = bars.select(*keys, *[F.col(c).cast("double").alias(c) for c in columns])
    long = typed.unpivot(list(keys), list(columns), "column", "v")
    groups = [*keys, "column"]
    g = long.groupBy(*groups).agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.percentile("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"),
        F.max("v").alias("max"))
    quartiles = [F.col("q")[i].alias(name) for i, name in enumerate(("q25", "q50", "q75"))]
    return g.select(*keys, "column", "n", "mean", "std", "min", *quartiles, "max")


def return_histogram(bars: DataFrame, bins: int = DEFAULTS.histogram_bins, keys=("symbol",)) -> DataFrame:
    """Percent returns counted in ``bins`` equal-width bins from each symbol's min to max.

    The maximum falls in the last bin; when min equals max every value is in
    bin 1. Empty bins are listed with count 0.
    """
    series = Window.partitionBy(*keys)
    p = (with_daily_return(bars, keys).select(*keys, (_r() * F.lit(100.0)).alias("p"))
         .withColumns({"lo": F.min("p").over(series), "hi": F.max("p").over(series)}).where(F.col("p").isNotNull()))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    raw_bin = F.floor((F.col("p") - F.col("lo")) / width).cast("int") + 1
    number = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins)))
    counts = p.groupBy(*keys, "lo", "hi", number.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    filled = counts.groupBy(*keys, "lo", "hi").agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("counts"))
    return (filled.select(*keys, "lo", "hi", "counts", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
            .select(*keys, "bin",
                    (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_low"),
                    (F.col("lo") + F.col("bin") * width).alias("bin_high"),
                    F.coalesce(F.try_element_at("counts", F.col("bin")), F.lit(0)).cast("long").alias("count")))


def approx_quantiles(df: DataFrame, value: str, probs: Sequence[float], names: Sequence[str],
                     keys: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate quantiles per key, rank error at most ``1/accuracy``.

    The sketch merges partial results, so memory per key stays bounded
    however many values a key holds.
    """
    q = F.percentile_approx(F.col(value), list(probs), accuracy)
    g = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(F.col(value)).alias("n"), q.alias("_q"))
    return g.select(*keys, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_return_quantiles(bars: DataFrame, keys=("symbol",)) -> DataFrame:
    r = with_daily_return(bars, keys)
    return approx_quantiles(r, R, (0.05, 0.25, 0.5, 0.75, 0.95), ("q05", "q25", "q50", "q75", "q95"), keys)


def report_summary(bars: DataFrame, s: IndicatorSettings = DEFAULTS, keys=("symbol",)) -> DataFrame:
    """Everything the text report needs, one row per symbol.

    One aggregate pass computes the return and market statistics, coverage,
    trend and volatility; the mean returns of the calendar months come from a
    second aggregate joined on the symbol (both sides are one row per symbol).
    """
    r = with_daily_return(bars, keys)
    sd = F.stddev_samp(_r())
    g = r.groupBy(*keys).agg(
        *return_stat_aggs(), *market_stat_aggs(),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("bar_count"),
        F.min_by("close", "ts").alias("first_close"), F.max_by("close", "ts").alias("latest_close"),
        (sd * F.lit(float(s.periods_per_year) ** 0.5 * 100.0)).alias("annualized_volatility_pct"))
    pct = safe_div(F.col("latest_close") - F.col("first_close"), F.col("first_close")) * F.lit(100.0)
    g = g.withColumn("pct_change", pct).withColumn("trend", trend_label(pct, s.trend_threshold_pct))
    months = returns_by_month(bars, keys).groupBy(*keys).agg(F.sort_array(F.collect_list(
        F.struct("month", "month_name", "avg_return"))).alias("months")).select(
        *[F.col(k).alias(f"_{k}") for k in keys], "months")
    same = [g[k].eqNullSafe(months[f"_{k}"]) for k in keys]
    return g.join(months, same, "left").drop(*[f"_{k}" for k in keys])


def exact_quantiles(counts: DataFrame, keys: Sequence[str], value: str, coarse: Column,
                    percents: dict[str, int]) -> DataFrame:
    """The smallest value that at least so many percent of a group's observations do not exceed, per name in ``percents``.

    ``counts`` has one row for each distinct ``value`` of a group, with ``n``, how often it
    occurs. ``coarse`` rounds values down to steps. The running count is taken over a
    group's steps first and then only over the values within the step that holds the wanted
    one, so no task needs all values of a group. NULL keys form groups of their own.
    """
    values = counts.select(*keys, F.col(value).alias("_value"), coarse.alias("_step"), "n")
    steps = values.groupBy(*keys, "_step").agg(F.sum("n").alias("_n"))
    group = Window.partitionBy(*keys)
    upto = F.sum("_n").over(group.orderBy("_step").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    steps = steps.withColumns({"_upto": upto, "_all": F.sum("_n").over(group)})
    # The wanted value is the ``rank``-th of its group, and the ``_rest``-th of its step.
    wanted = F.explode(F.array(*[F.struct(F.lit(name).alias("_name"), F.lit(p).alias("_percent"))
                                 for name, p in percents.items()]))
    rank = F.ceil(F.col("_all") * F.col("_percent") / 100)
    places = (steps.select("*", wanted.alias("_wanted")).select("*", "_wanted.*")
              .withColumn("_rest", rank - F.col("_upto") + F.col("_n"))
              .where(F.col("_rest").between(1, F.col("_n")))
              .select(*[F.col(k).alias(f"_at_{k}") for k in keys], F.col("_step").alias("_at_step"), "_name", "_rest"))
    within = Window.partitionBy(*keys, "_name").orderBy("_value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = values.join(places, [F.col(k).eqNullSafe(F.col(f"_at_{k}")) for k in keys] + [F.col("_step") == F.col("_at_step")])
    found = found.withColumn("_upto", F.sum("n").over(within)).where(F.col("_upto") >= F.col("_rest"))
    return found.groupBy(*keys).agg(*[F.min(F.when(F.col("_name") == name, F.col("_value"))).alias(name) for name in percents])


def drawdown(bars: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Each bar's fall from the highest close so far, with the largest fall of the whole series and its dates.

    A close that is not above 0 is no fall: ``drawdown`` is NULL there. Ties go to the
    earliest bars. One window specification serves running and whole-series values.
    """
    running, whole = full_frame(keys), Window.partitionBy(*keys)
    # The highest close and the earliest bar that had it.
    top = F.min(F.struct((-F.col("close")).alias("close"), F.col("ts"))).over(running)
    fall = F.when(F.col("close") > 0, F.col("close") / F.col("peak") - 1)
    placed = (bars.select(*keys, "ts", "close", top.alias("_top")).withColumn("peak", -F.col("_top.close"))
              .withColumn("drawdown", fall))
    worst = F.min(F.when(F.col("drawdown").isNotNull(), F.struct("drawdown", "ts", F.col("_top.ts").alias("start")))).over(whole)
    return placed.withColumn("_worst", worst).select(
        *keys, "ts", "close", "peak", "drawdown", F.col("_worst.drawdown").alias("max_drawdown"),
        F.col("_worst.start").alias("max_drawdown_start"), F.col("_worst.ts").alias("max_drawdown_end"))
