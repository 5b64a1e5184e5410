WITH {base}
SELECT symbol, year(ts)::INTEGER AS year, avg(r) AS avg_return FROM rets GROUP BY ALL
