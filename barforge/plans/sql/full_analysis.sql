WITH {base},
m AS (SELECT symbol, avg(r) AS mu FROM rets GROUP BY symbol),
c AS (SELECT rets.*, r - mu AS d FROM rets JOIN m USING (symbol)),
agg AS (
  SELECT symbol, avg(r) AS mean_return, median(r) AS median_return, max(r) AS max_return, min(r) AS min_return,
         stddev_samp(r) AS std_dev, var_samp(r) AS variance,
         avg(d * d) FILTER (WHERE r IS NOT NULL) AS m2, avg(d * d * d) FILTER (WHERE r IS NOT NULL) AS m3,
         avg(d * d * d * d) FILTER (WHERE r IS NOT NULL) AS m4,
         max(close) AS highest_close, min(close) AS lowest_close, avg(high - low) AS average_daily_range,
         max(r) AS largest_gain_pct, arg_min(ts, (-r, ts)) FILTER (WHERE r IS NOT NULL) AS largest_gain_date,
         min(r) AS largest_loss_pct, arg_min(ts, (r, ts)) FILTER (WHERE r IS NOT NULL) AS largest_loss_date
  FROM c GROUP BY symbol)
SELECT symbol, mean_return, median_return, max_return, min_return, std_dev, variance,
       CASE WHEN m2 > 0 THEN m3 / pow(m2, 1.5) END AS skewness,
       CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END AS kurtosis,
       highest_close, lowest_close, average_daily_range, largest_gain_pct, largest_gain_date,
       largest_loss_pct, largest_loss_date
FROM agg
