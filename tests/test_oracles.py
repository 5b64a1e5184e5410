"""Every job that has a DuckDB statement returns the same rows as that statement."""

import pytest

from barforge.plans.catalog import JOBS
from barforge.plans.oracles import oracle_queries
from tests.compare import assert_same

KEYS = {
    "parse_bar_dates": ["fetch_id", "seq"],
    "dedup_bars_first": ["fetch_id", "ts"],
    "forward_fill_prices": ["fetch_id", "ts"],
    "cleaning_audit": ["fetch_id"],
    "quarantine_bad_bars": ["fetch_id", "seq"],
    "ingest_vendor_bars": ["fetch_id", "seq"],
    "download_audit": ["symbol"],
    "returns_by_year": ["symbol", "year"],
    "returns_by_month": ["symbol", "month"],
    "returns_by_weekday": ["symbol", "weekday"],
    "seasonality": ["symbol", "grain", "ordinal"],
    "monthly_returns": ["symbol", "month_end"],
    "column_profile": ["symbol", "column"],
    "weekly_bars": ["symbol", "week_start"],
    "return_histogram": ["symbol", "bin"],
    "tick_bars": ["interval", "symbol", "bucket_start"],
    "event_hourly_bars": ["symbol", "hour"],
    "approx_tick_price_quantiles": ["symbol", "day"],
    "trend_breadth": ["asset_class", "trend"],
    "summary_tables": ["symbol", "sheet", "metric"],
    "chart_series": ["symbol", "ts", "panel", "series"],
    "tick_price_ema": ["trade_id"],
    "trading_hour_status": ["symbol", "hour"],
    "quarantine_bad_trades": ["trade_id"],
    "trade_feed_delays": ["venue", "day"],
    "asset_class_index": ["asset_class", "ts"],
    "gap_report": ["symbol", "first_missing"],
}
PER_SYMBOL = {"return_stats", "market_stats", "full_analysis", "kpis", "overall_trend",
              "annualized_volatility", "best_worst_month", "period_coverage", "approx_return_quantiles",
              "symbol_leaderboard", "latest_indicator_snapshot"}

ORACLES = oracle_queries()


def keys_of(name):
    if name in KEYS:
        return KEYS[name]
    return ["symbol"] if name in PER_SYMBOL else ["symbol", "ts"]


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_duckdb(spark, sf001, name):
    assert_same(JOBS[name](spark, sf001), ORACLES[name], sf001, keys_of(name))
