WITH {base}
SELECT symbol, (isodow(ts) - 1)::INTEGER AS weekday, dayname(ts) AS weekday_name, avg(r) AS avg_return
FROM rets GROUP BY ALL
