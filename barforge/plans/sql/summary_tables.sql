WITH {base},
stats AS (
  SELECT symbol, avg(r) AS mean_return, median(r) AS median_return, max(r) AS max_return, min(r) AS min_return,
         stddev_samp(r) AS std_dev, var_samp(r) AS variance, max(close) AS highest_close, min(close) AS lowest_close,
         avg(high - low) AS average_daily_range, max(r) AS largest_gain_pct, min(r) AS largest_loss_pct,
         avg(power(r - m, 3)) / nullif(power(var_pop(r), 1.5), 0) AS skewness,
         avg(power(r - m, 4)) / nullif(power(var_pop(r), 2), 0) - 3 AS kurtosis,
         arg_min(ts, (-r, ts)) FILTER (r IS NOT NULL) AS largest_gain_date,
         arg_min(ts, (r, ts)) FILTER (r IS NOT NULL) AS largest_loss_date
  FROM (SELECT *, avg(r) OVER (PARTITION BY symbol) AS m FROM rets) GROUP BY symbol),
numbers AS (
  UNPIVOT (SELECT * EXCLUDE (largest_gain_date, largest_loss_date) FROM stats)
  ON COLUMNS(* EXCLUDE (symbol)) INTO NAME metric VALUE value),
rows AS (
  SELECT symbol, metric, value, NULL::TIMESTAMP AS value_ts FROM numbers
  UNION ALL SELECT symbol, 'largest_gain_date', NULL, largest_gain_date FROM stats
  UNION ALL SELECT symbol, 'largest_loss_date', NULL, largest_loss_date FROM stats)
SELECT symbol, CASE WHEN metric IN ('mean_return', 'median_return', 'max_return', 'min_return', 'std_dev', 'variance', 'skewness',
                                    'kurtosis') THEN 'return_stats' ELSE 'market_stats' END AS sheet, metric, value, value_ts
FROM rows
