WITH {base}
SELECT symbol, ts, close,
       CASE WHEN count(close) OVER w = 20 THEN avg(close) OVER w END AS rolling_mean_20,
       CASE WHEN count(close) OVER w = 20 THEN stddev_samp(close) OVER w END AS rolling_std_20,
       CASE WHEN count(r) OVER w = 20 THEN stddev_samp(r) OVER w END AS rolling_volatility_20
FROM rets WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
