WITH {base},
per_month AS (SELECT symbol, last_day(ts) AS month_end, product(1 + r) AS growth FROM rets GROUP BY ALL),
span AS (SELECT symbol, min(date_trunc('month', ts)) AS lo, max(date_trunc('month', ts)) AS hi FROM bars GROUP BY symbol),
months AS (
  SELECT symbol, last_day(m) AS month_end
  FROM span, LATERAL (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS m))
SELECT months.symbol, months.month_end, coalesce((growth - 1) * 100, 0) AS monthly_return_pct,
       coalesce((growth - 1) * 100, 0) >= 0 AS is_gain
FROM months LEFT JOIN per_month USING (symbol, month_end)
