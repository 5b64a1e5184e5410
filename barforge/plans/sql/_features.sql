wins AS (
  SELECT symbol, ts, open, high, low, close, volume,
         row_number() OVER w AS rn,
         close / nullif(lag(close) OVER w, 0) - 1 AS daily_return,
         CASE WHEN close / nullif(lag(close) OVER w, 0) > 0 THEN ln(close / nullif(lag(close) OVER w, 0)) END AS log_return,
         high - low AS high_low_range, abs(close - open) AS candle_body_size,
         CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS sma20,
         CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS sma50,
         (close / nullif(lag(close, 10) OVER w, 0) - 1) * 100 AS roc,
         CASE WHEN count(close) OVER w20 = 20 THEN stddev_samp(close) OVER w20 END AS sd20
  FROM series
  WINDOW w AS (PARTITION BY symbol ORDER BY ts),
         w20 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)),
wins2 AS (
  SELECT *,
         CASE WHEN count(log_return) OVER w20 = 20 THEN stddev_samp(log_return) OVER w20 * sqrt(252) END AS historical_volatility,
         CASE WHEN count(daily_return) OVER w20 = 20 THEN stddev_samp(daily_return) OVER w20 END AS rolling_volatility_20
  FROM wins WINDOW w20 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)),
feat AS (
  SELECT w.symbol, w.ts, w.open, w.high, w.low, w.close, w.volume,
         w.daily_return, w.log_return, w.high_low_range, w.candle_body_size, w.sma20, w.sma50,
         s.e20 AS ema20, s.e50 AS ema50, s.e200 AS ema200, s.rsi14, s.macd, s.sig AS signal,
         s.macd - s.sig AS macd_histogram, w.roc, s.atr14s AS atr14,
         w.sma20 AS bb_middle, w.sma20 + 2 * w.sd20 AS bb_upper, w.sma20 - 2 * w.sd20 AS bb_lower,
         w.historical_volatility, w.sma20 AS rolling_mean_20, w.sd20 AS rolling_std_20, w.rolling_volatility_20,
         a.adx, s.label AS supertrend
  FROM wins2 w JOIN dxs s USING (symbol, rn) JOIN adxs a USING (symbol, rn))
