WITH {base},
bm AS (SELECT symbol, month(ts) AS month, monthname(ts) AS month_name, avg(r) AS avg_return FROM rets GROUP BY ALL),
best AS (SELECT symbol, month_name, avg_return,
                row_number() OVER (PARTITION BY symbol ORDER BY avg_return DESC, month) AS b,
                row_number() OVER (PARTITION BY symbol ORDER BY avg_return ASC, month) AS w
         FROM bm WHERE avg_return IS NOT NULL),
syms AS (SELECT DISTINCT symbol FROM bm)
SELECT s.symbol, b.month_name AS strongest_month, b.avg_return AS strongest_avg_return,
       w.month_name AS weakest_month, w.avg_return AS weakest_avg_return
FROM syms s LEFT JOIN best b ON b.symbol = s.symbol AND b.b = 1
            LEFT JOIN best w ON w.symbol = s.symbol AND w.w = 1
