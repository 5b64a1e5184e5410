WITH {base},
b AS (
  SELECT symbol, ts, close,
         CASE WHEN count(close) OVER w = 20 THEN avg(close) OVER w END AS mid,
         CASE WHEN count(close) OVER w = 20 THEN stddev_samp(close) OVER w END AS sd
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT symbol, ts, close, mid AS bb_middle, mid + 2 * sd AS bb_upper, mid - 2 * sd AS bb_lower FROM b
