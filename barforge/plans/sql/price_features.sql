WITH {base}
SELECT symbol, ts, close, r AS daily_return,
       CASE WHEN close / nullif(lag(close) OVER w, 0) > 0 THEN ln(close / nullif(lag(close) OVER w, 0)) END AS log_return,
       high - low AS high_low_range, abs(close - open) AS candle_body_size
FROM rets WINDOW w AS (PARTITION BY symbol ORDER BY ts)
