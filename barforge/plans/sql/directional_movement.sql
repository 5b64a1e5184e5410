WITH {base},
moves AS (
  SELECT symbol, ts, close, high - lag(high) OVER w AS up, lag(low) OVER w - low AS down
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY ts))
SELECT symbol, ts, close,
       CASE WHEN up > down AND up > 0 THEN up ELSE 0 END AS plus_dm,
       CASE WHEN down > up AND down > 0 THEN down ELSE 0 END AS minus_dm
FROM moves
