"""Statistics jobs over the clean bars: returns, seasonality, trend, ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.operators import stats as S
from barforge.operators import universe as U
from barforge.operators.windows import with_daily_return
from barforge.plans.indicators import _bars
from barforge.plans.layers import layer_path, new_version, read_layer, write_layer
from barforge.session import shared_dir
from barforge.sources.tables import read_instruments


def return_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.return_stats(_bars(spark, tables_dir))


def market_stats(spark, tables_dir):
    return S.market_stats(_bars(spark, tables_dir))


def fixed_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean bars with their daily return, written once to the shared checkpoint folder.

    For jobs that run several actions over the bars (a size check, then one
    write per stored table): each action then reads these rows instead of
    cleaning the raw rows again.
    """
    shared_dir(spark)
    return with_daily_return(_bars(spark, tables_dir)).checkpoint(eager=True)


def full_analysis_frames(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The per-symbol statistics row and the seasonality rows that go with it."""
    bars = fixed_bars(spark, tables_dir)
    return {"summary": S.full_analysis(bars), "seasonality": S.seasonality(bars)}


def full_analysis(spark, tables_dir):
    """Store the per-symbol statistics with their seasonality rows; return the statistics."""
    frames = full_analysis_frames(spark, tables_dir)
    with new_version(spark, layer_path(spark, tables_dir, "full_analysis", "analysis")) as root:
        for name, df in frames.items():
            write_layer(df, f"{root}/{name}", sort_by=("symbol",))
    return read_layer(spark, f"{root}/summary")


def returns_by_year(spark, tables_dir):
    return S.returns_by_year(_bars(spark, tables_dir))


def returns_by_month(spark, tables_dir):
    """Mean return per symbol and calendar month, January first."""
    return S.returns_by_month(_bars(spark, tables_dir)).orderBy("symbol", "month")


def returns_by_weekday(spark, tables_dir):
    return S.returns_by_weekday(_bars(spark, tables_dir))


GRAIN_ORDER = {"year": 0, "month": 1, "weekday": 2}


def seasonality(spark, tables_dir):
    """Yearly, monthly and weekday mean returns, in that order per symbol."""
    out = S.seasonality(_bars(spark, tables_dir))
    grain = F.create_map(*[F.lit(x) for kv in GRAIN_ORDER.items() for x in kv])[F.col("grain")]
    return out.orderBy("symbol", grain, "ordinal")


def monthly_returns(spark, tables_dir):
    return S.monthly_returns(_bars(spark, tables_dir))


def kpis(spark, tables_dir):
    return S.kpis(_bars(spark, tables_dir))


def overall_trend(spark, tables_dir):
    return S.overall_trend(_bars(spark, tables_dir))


def annualized_volatility(spark, tables_dir):
    return S.annualized_volatility(_bars(spark, tables_dir))


def best_worst_month(spark, tables_dir):
    return S.best_worst_month(S.returns_by_month(_bars(spark, tables_dir)))


def period_coverage(spark, tables_dir):
    return S.period_coverage(_bars(spark, tables_dir))


def column_profile(spark, tables_dir):
    return S.column_profile(_bars(spark, tables_dir))


def return_histogram(spark, tables_dir):
    return S.return_histogram(_bars(spark, tables_dir))


def approx_return_quantiles(spark, tables_dir):
    return S.approx_return_quantiles(_bars(spark, tables_dir))


def symbol_leaderboard(spark, tables_dir):
    return U.symbol_leaderboard(_bars(spark, tables_dir), read_instruments(spark, tables_dir))


def trend_breadth(spark, tables_dir):
    return U.trend_breadth(symbol_leaderboard(spark, tables_dir))


def drawdown(spark, tables_dir):
    return S.drawdown(_bars(spark, tables_dir))


def asset_class_index(spark, tables_dir):
    return U.asset_class_index(_bars(spark, tables_dir), read_instruments(spark, tables_dir))
