WITH {base},
long AS (
  UNPIVOT (SELECT symbol, open, high, low, close, volume FROM bars)
  ON open, high, low, close, volume INTO NAME "column" VALUE v)
SELECT symbol, "column", count(v)::BIGINT AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM long GROUP BY ALL
