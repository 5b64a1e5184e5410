WITH {base},
t AS (SELECT symbol, (arg_max(close, ts) - arg_min(close, ts)) / nullif(arg_min(close, ts), 0) * 100 AS pct_change FROM bars GROUP BY symbol),
ac AS (SELECT symbol, max(asset_class) AS asset_class FROM instruments GROUP BY symbol),
j AS (
  SELECT ac.asset_class, pct_change,
         CASE WHEN pct_change > 5 THEN 'Uptrend' WHEN pct_change < -5 THEN 'Downtrend'
              WHEN pct_change IS NOT NULL THEN 'Sideways / Range-bound' END AS trend
  FROM t LEFT JOIN ac ON ac.symbol = t.symbol)
SELECT asset_class, trend, count(*)::BIGINT AS symbols, avg(pct_change) AS mean_pct_change FROM j GROUP BY ALL
