WITH {base},
t AS (SELECT symbol, (arg_max(close, ts) - arg_min(close, ts)) / nullif(arg_min(close, ts), 0) * 100 AS pct_change,
             stddev_samp(r) * sqrt(252) * 100 AS annualized_volatility_pct FROM rets GROUP BY symbol),
ac AS (SELECT symbol, max(asset_class) AS asset_class FROM instruments GROUP BY symbol),
j AS (
  SELECT t.symbol, ac.asset_class, pct_change,
         CASE WHEN pct_change > 5 THEN 'Uptrend' WHEN pct_change < -5 THEN 'Downtrend'
              WHEN pct_change IS NOT NULL THEN 'Sideways / Range-bound' END AS trend,
         annualized_volatility_pct
  FROM t LEFT JOIN ac ON ac.symbol = t.symbol)
SELECT symbol, asset_class, pct_change, trend, annualized_volatility_pct,
       CASE WHEN pct_change IS NOT NULL THEN (rank() OVER (PARTITION BY pct_change IS NULL ORDER BY pct_change DESC))::INTEGER END AS rank_return,
       CASE WHEN annualized_volatility_pct IS NOT NULL THEN (rank() OVER (PARTITION BY annualized_volatility_pct IS NULL ORDER BY annualized_volatility_pct ASC))::INTEGER END AS rank_volatility
FROM j
