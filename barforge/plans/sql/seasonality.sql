WITH {base}
SELECT symbol, 'year' AS grain, year(ts)::INTEGER AS ordinal, CAST(year(ts) AS VARCHAR) AS label, avg(r) AS avg_return
FROM rets GROUP BY ALL
UNION ALL
SELECT symbol, 'month', month(ts)::INTEGER, monthname(ts), avg(r) FROM rets GROUP BY ALL
UNION ALL
SELECT symbol, 'weekday', (isodow(ts) - 1)::INTEGER, dayname(ts), avg(r) FROM rets GROUP BY ALL
