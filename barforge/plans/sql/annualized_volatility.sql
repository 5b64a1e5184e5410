WITH {base}
SELECT symbol, stddev_samp(r) * 100 AS daily_std_pct, stddev_samp(r) * sqrt(252) * 100 AS annualized_volatility_pct
FROM rets GROUP BY symbol
