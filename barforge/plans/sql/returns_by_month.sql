WITH {base}
SELECT symbol, month(ts)::INTEGER AS month, monthname(ts) AS month_name, avg(r) AS avg_return FROM rets GROUP BY ALL
