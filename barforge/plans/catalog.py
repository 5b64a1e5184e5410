"""Every job by name, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barforge.plans import analysis, cleaning, indicators, outputs, pipeline, ticks

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "ingest_vendor_bars": cleaning.ingest_vendor_bars,
    "parse_bar_dates": cleaning.parse_bar_dates,
    "dedup_bars_first": cleaning.dedup_bars_first,
    "forward_fill_prices": cleaning.forward_fill_prices,
    "clean_bars": cleaning.clean_bars,
    "cleaning_audit": cleaning.cleaning_audit,
    "quarantine_bad_bars": cleaning.quarantine_bad_bars,
    "import_vendor_files": cleaning.import_vendor_files,
    "upsert_bar_history": cleaning.upsert_bar_history,
    "select_range": cleaning.select_range,
    "download_audit": cleaning.download_audit,
    "gap_report": cleaning.gap_report,
    "price_features": indicators.price_features,
    "true_range": indicators.true_range,
    "directional_movement": indicators.directional_movement,
    "rate_of_change": indicators.rate_of_change,
    "sma": indicators.sma,
    "bollinger_bands": indicators.bollinger_bands,
    "historical_volatility": indicators.historical_volatility,
    "rolling_statistics": indicators.rolling_statistics,
    "ema": indicators.ema,
    "rsi": indicators.rsi,
    "macd": indicators.macd,
    "atr": indicators.atr,
    "directional_index": indicators.directional_index,
    "adx": indicators.adx,
    "supertrend": indicators.supertrend,
    "supertrend_reference_compat": indicators.supertrend_reference_compat,
    "trend_flips": indicators.trend_flips,
    "moving_averages": indicators.moving_averages,
    "momentum_indicators": indicators.momentum_indicators,
    "volatility_indicators": indicators.volatility_indicators,
    "trend_indicators": indicators.trend_indicators,
    "all_indicators": indicators.all_indicators,
    "latest_rows": indicators.latest_rows,
    "earliest_rows": indicators.earliest_rows,
    "latest_indicator_snapshot": indicators.latest_indicator_snapshot,
    "return_stats": analysis.return_stats,
    "market_stats": analysis.market_stats,
    "full_analysis": analysis.full_analysis,
    "returns_by_year": analysis.returns_by_year,
    "returns_by_month": analysis.returns_by_month,
    "returns_by_weekday": analysis.returns_by_weekday,
    "seasonality": analysis.seasonality,
    "monthly_returns": analysis.monthly_returns,
    "kpis": analysis.kpis,
    "overall_trend": analysis.overall_trend,
    "annualized_volatility": analysis.annualized_volatility,
    "best_worst_month": analysis.best_worst_month,
    "period_coverage": analysis.period_coverage,
    "column_profile": analysis.column_profile,
    "return_histogram": analysis.return_histogram,
    "approx_return_quantiles": analysis.approx_return_quantiles,
    "symbol_leaderboard": analysis.symbol_leaderboard,
    "trend_breadth": analysis.trend_breadth,
    "drawdown": analysis.drawdown,
    "asset_class_index": analysis.asset_class_index,
    "chart_series": outputs.chart_series,
    "summary_tables": outputs.summary_tables,
    "market_report": outputs.market_report,
    "daily_market_run": pipeline.daily_market_run,
    "ranged_market_run": pipeline.ranged_market_run,
    "refresh_feature_layer": pipeline.refresh_feature_layer,
    "tick_bars": ticks.tick_bars,
    "tick_hourly_indicators": ticks.tick_hourly_indicators,
    "approx_tick_price_quantiles": ticks.approx_tick_price_quantiles,
    "tick_price_ema": ticks.tick_price_ema,
    "trading_hour_status": ticks.trading_hour_status,
    "quarantine_bad_trades": ticks.quarantine_bad_trades,
    "trade_feed_delays": ticks.trade_feed_delays,
    "weekly_bars": ticks.weekly_bars,
    "event_hourly_bars": ticks.event_hourly_bars,
}
