WITH {base},
g AS (SELECT symbol, arg_min(close, ts) AS first_close, arg_max(close, ts) AS last_close FROM bars GROUP BY symbol),
p AS (SELECT *, (last_close - first_close) / nullif(first_close, 0) * 100 AS pct_change FROM g)
SELECT symbol, first_close, last_close, pct_change,
       CASE WHEN pct_change > 5 THEN 'Uptrend' WHEN pct_change < -5 THEN 'Downtrend'
            WHEN pct_change IS NOT NULL THEN 'Sideways / Range-bound' END AS trend
FROM p
