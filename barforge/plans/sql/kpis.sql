WITH {base}
SELECT symbol, arg_max(close, ts) AS latest_price, max(close) AS highest_price, min(close) AS lowest_price,
       avg(r) * 100 AS avg_daily_return_pct, avg(high - low) AS avg_daily_range
FROM rets GROUP BY symbol
