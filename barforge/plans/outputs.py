"""Jobs that produce dashboard tables, workbook sheets and text reports."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from barforge.config import DEFAULTS
from barforge.operators import indicators as I
from barforge.operators import outputs as O
from barforge.operators import stats as S
from barforge.operators.rows import latest_rows
from barforge.plans.analysis import fixed_bars
from barforge.plans.cleaning import BARS_PER_TASK
from barforge.plans.layers import layer_path, new_version, read_layer, write_layer
from barforge.schema import BAR_COLUMNS
from barforge.session import shared_dir
from barforge.sources.tables import partitions_of


def bar_features(bars: DataFrame) -> DataFrame:
    """All indicators of stored bars, a large table dealt over as many tasks as its rows need."""
    partitions = partitions_of(bars, BARS_PER_TASK)
    bars = bars.select(*BAR_COLUMNS)
    return I.all_indicators(bars.repartition(partitions, "symbol") if partitions else bars)


def dashboard_tables(features: DataFrame, bars: DataFrame) -> dict[str, DataFrame]:
    """The chart series and the histogram, monthly-return and KPI tables beside them."""
    return {
        "series": O.chart_series(features),
        "return_histogram": S.return_histogram(bars),
        "monthly_returns": S.monthly_returns(bars),
        "kpis": S.kpis(bars),
    }


def write_tables(tables: dict[str, DataFrame], root: str) -> None:
    """Write each table to ``root/<name>``."""
    for name, df in tables.items():
        write_layer(df, f"{root}/{name}")


def chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the dashboard tables and return the long chart series."""
    bars = fixed_bars(spark, tables_dir)
    tables = dashboard_tables(bar_features(bars), bars)
    with new_version(spark, layer_path(spark, tables_dir, "chart_series", "dashboard")) as root:
        write_tables(tables, root)
    return read_layer(spark, f"{root}/series")


def workbook_tables(features: DataFrame, bars: DataFrame) -> dict[str, DataFrame]:
    """The six workbook tables: metric sheets, seasonal tables and the latest rows."""
    return {
        "metrics": O.summary_metric_rows(S.full_analysis(bars)),
        "returns_by_year": S.returns_by_year(bars),
        "returns_by_month": S.returns_by_month(bars),
        "returns_by_weekday": S.returns_by_weekday(bars),
        "latest_rows": latest_rows(features, DEFAULTS.latest_rows),
    }


def summary_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all six workbook tables together and return the metric rows."""
    bars = fixed_bars(spark, tables_dir)
    tables = workbook_tables(bar_features(bars), bars)
    with new_version(spark, layer_path(spark, tables_dir, "summary_tables", "workbook")) as root:
        write_tables(tables, root)
    return read_layer(spark, f"{root}/metrics")


def reports(bars: DataFrame, generated: str = "") -> DataFrame:
    """The text report of every symbol; ``generated`` is the time to print, now unless given."""
    now = datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M UTC")
    return O.market_report(S.report_summary(bars), generated or now)


def write_reports(df: DataFrame, path: str) -> None:
    """One UTF-8 text file per symbol, below ``path/symbol=<symbol>/``."""
    df.select("symbol", "report").repartition("symbol").write.mode("overwrite") \
        .partitionBy("symbol").text(path)


def market_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render and store one text report per symbol; return the reports."""
    shared_dir(spark)
    out = reports(fixed_bars(spark, tables_dir)).checkpoint(eager=True)
    with new_version(spark, layer_path(spark, tables_dir, "market_report", "reports")) as path:
        write_reports(out, path)
    return out
