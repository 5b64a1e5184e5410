WITH {base},
lr AS (
  SELECT symbol, ts, close,
         CASE WHEN close / nullif(lag(close) OVER w, 0) > 0 THEN ln(close / nullif(lag(close) OVER w, 0)) END AS log_return
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY ts))
SELECT symbol, ts, close,
       CASE WHEN count(log_return) OVER w = 20 THEN stddev_samp(log_return) OVER w * sqrt(252) END AS historical_volatility
FROM lr WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
