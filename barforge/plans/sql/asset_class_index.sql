WITH {base},
changes AS (
  SELECT symbol, ts, close / lag(close) OVER (PARTITION BY symbol ORDER BY ts) - 1 AS r FROM bars WHERE close > 0),
daily AS (
  SELECT asset_class, ts, count(*)::BIGINT AS members, (count(*) FILTER (r > 0))::BIGINT AS advancers,
         (count(*) FILTER (r < 0))::BIGINT AS decliners, avg(r) AS mean_return
  FROM changes LEFT JOIN instruments USING (symbol) WHERE r IS NOT NULL GROUP BY asset_class, ts)
SELECT *, 100 * product(1 + mean_return) OVER (PARTITION BY asset_class ORDER BY ts) AS index_level FROM daily
