WITH {base},
history AS (SELECT DISTINCT symbol, ts::DATE AS day FROM cleaned_all),
pairs AS (
  SELECT symbol, lag(day) OVER (PARTITION BY symbol ORDER BY day) AS last_before, day AS first_after FROM history),
days AS (
  SELECT *, unnest(generate_series(last_before + 1, first_after - 1, INTERVAL 1 DAY))::DATE AS day FROM pairs
  WHERE first_after > last_before + 1)
SELECT symbol, min(day) AS first_missing, max(day) AS last_missing, count(*)::BIGINT AS missing_days, last_before, first_after
FROM days WHERE symbol LIKE '%-X' OR isodow(day) < 6 GROUP BY symbol, last_before, first_after
