WITH {base}
SELECT symbol, ts, close,
       CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS sma20,
       CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS sma50
FROM bars
WINDOW w20 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
       w50 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
