WITH {base}
SELECT symbol, max(close) AS highest_close, min(close) AS lowest_close, avg(high - low) AS average_daily_range,
       max(r) AS largest_gain_pct, arg_min(ts, (-r, ts)) FILTER (WHERE r IS NOT NULL) AS largest_gain_date,
       min(r) AS largest_loss_pct, arg_min(ts, (r, ts)) FILTER (WHERE r IS NOT NULL) AS largest_loss_date
FROM rets GROUP BY symbol
