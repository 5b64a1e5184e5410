"""Presentation tables: dashboard series, workbook metric sheets and the text report.

These reshape results already computed per symbol; each report is one string
column built by Spark expressions, one row per symbol.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dashboard panels and the feature columns each one plots.
CHART_PANELS = (
    ("candles", ("open", "high", "low", "close", "ema20", "ema50", "ema200")),
    ("trend", ("close", "sma20", "sma50")),
    ("rsi", ("rsi14",)),
    ("macd", ("macd", "signal", "macd_histogram")),
    ("bollinger", ("close", "bb_upper", "bb_middle", "bb_lower")),
    ("volatility", ("historical_volatility",)),
)

RETURN_METRICS = ("mean_return", "median_return", "max_return", "min_return", "std_dev", "variance",
                  "skewness", "kurtosis")
MARKET_METRICS = ("highest_close", "lowest_close", "average_daily_range", "largest_gain_pct",
                  "largest_gain_date", "largest_loss_pct", "largest_loss_date")
DATE_METRICS = ("largest_gain_date", "largest_loss_date")


def chart_series(features: DataFrame, keys: Sequence[str] = ("symbol",), time: str = "ts") -> DataFrame:
    """Long ``(symbol, ts, panel, series, value)`` rows of every non-null plotted value.

    Volatility is shown in percent. Panels whose columns are absent are skipped.
    """
    cells = []
    for panel, series in CHART_PANELS:
        for name in series:
            if name not in features.columns:
                continue
            value = F.col(name).cast("double")
            if panel == "volatility":
                value = value * F.lit(100.0)
            cells.append(F.struct(F.lit(panel).alias("panel"), F.lit(name).alias("series"),
                                  value.alias("value")))
    long = features.select(*keys, time, F.inline(F.array(*cells)))
    return long.where(F.col("value").isNotNull())


def metric_rows(stats: DataFrame, sheet: str, metrics: Sequence[str], keys=("symbol",)) -> DataFrame:
    """One row per (symbol, metric): numbers in ``value``, dates in ``value_ts``."""
    cells = []
    for m in metrics:
        is_date = m in DATE_METRICS
        cells.append(F.struct(
            F.lit(m).alias("metric"),
            (F.lit(None).cast("double") if is_date else F.col(m).cast("double")).alias("value"),
            (F.col(m).cast("timestamp_ntz") if is_date else F.lit(None).cast("timestamp_ntz")).alias("value_ts")))
    return stats.select(*keys, F.lit(sheet).alias("sheet"), F.inline(F.array(*cells)))


def summary_metric_rows(analysis: DataFrame, keys=("symbol",)) -> DataFrame:
    """The return and market statistic sheets as metric-value rows."""
    return (metric_rows(analysis, "return_stats", RETURN_METRICS, keys)
            .unionByName(metric_rows(analysis, "market_stats", MARKET_METRICS, keys)))


def _number(x: Column, places: int = 2, sign: bool = False, unit: str = "") -> Column:
    """Rounded text of a number with its unit; ``n/a`` when missing."""
    v = F.round(x, places)
    return F.when(v.isNotNull(), F.format_string(f"%{'+' if sign else ''},.{places}f{unit.replace('%', '%%')}", v)
                  ).otherwise("n/a")


def _percent(share: Column, places: int = 2, sign: bool = True) -> Column:
    return _number(share * F.lit(100.0), places, sign, "%")


def _day(ts: Column) -> Column:
    return F.coalesce(F.date_format(ts, "yyyy-MM-dd"), F.lit("n/a"))


def market_report(summary: DataFrame, generated: str) -> DataFrame:
    """One plain-text report per symbol, from the rows of ``report_summary``.

    The first line says how the symbol did. Below it, the last close is placed
    within the range of all closes, usual days are set against the extreme
    ones, and every calendar month is listed with its mean daily return.
    ``generated`` is the time to print.
    """
    c = F.col
    span = c("highest_close") - c("lowest_close")
    height = F.when(span > 0, (c("latest_close") - c("lowest_close")) / span)
    below = F.when(c("highest_close") > 0, 1 - c("latest_close") / c("highest_close"))
    tail = (F.when(c("skewness") < 0, "falls reach further than rises")
            .when(c("skewness") > 0, "rises reach further than falls").otherwise("rises and falls reach equally far"))
    month = F.transform("months", lambda m: F.concat(
        F.lit("  "), F.rpad(m["month_name"], 10, " "), F.lpad(_percent(m["avg_return"], 3), 9, " ")))
    text = F.concat_ws(
        "\n",
        F.concat(F.coalesce("symbol", F.lit("n/a")), F.lit(": "), F.coalesce("trend", F.lit("no trend")), F.lit(", "),
                 _number(c("pct_change"), 2, True, "%"), F.lit(" in "), c("bar_count").cast("string"), F.lit(" bars")),
        F.concat(_day(c("first_ts")), F.lit(" to "), _day(c("last_ts")), F.lit(f"; written {generated}")),
        F.lit(""),
        F.concat(F.lit("Price now    "), _number(c("latest_close")), F.lit(", "), _percent(below, 1, False),
                 F.lit(" under its highest close")),
        F.concat(F.lit("Price range  "), _number(c("lowest_close")), F.lit(" .. "), _number(c("highest_close")),
                 F.lit("; now at "), _percent(height, 0, False), F.lit(" of it")),
        F.concat(F.lit("Usual day    "), _percent(c("median_return"), 3), F.lit(" (mean "),
                 _percent(c("mean_return"), 3), F.lit("), give or take "), _percent(c("std_dev"), 2, False),
                 F.lit("; "), _number(c("average_daily_range")), F.lit(" between high and low")),
        F.concat(F.lit("Usual year   give or take "), _number(c("annualized_volatility_pct"), 1, False, "%")),
        F.concat(F.lit("Extremes     "), _percent(c("largest_loss_pct")), F.lit(" on "), _day(c("largest_loss_date")),
                 F.lit(", "), _percent(c("largest_gain_pct")), F.lit(" on "), _day(c("largest_gain_date"))),
        F.when(c("skewness").isNotNull(), F.concat(
            F.lit("Shape        "), tail, F.lit(" (skewness "), _number(c("skewness")), F.lit(", excess kurtosis "),
            _number(c("kurtosis")), F.lit(")"))),
        F.lit(""),
        F.lit("Mean daily return by calendar month"),
        F.array_join(month, "\n"))
    return summary.select("symbol", text.alias("report"))
