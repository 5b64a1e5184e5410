WITH {base},
p AS (SELECT symbol, 100 * r AS p FROM rets WHERE r IS NOT NULL),
b AS (SELECT symbol, min(p) AS lo, max(p) AS hi FROM p GROUP BY symbol),
binned AS (
  SELECT p.symbol, CASE WHEN hi = lo THEN 1 ELSE least(floor((p - lo) / ((hi - lo) / 80))::INTEGER + 1, 80) END AS bin
  FROM p JOIN b USING (symbol)),
counts AS (SELECT symbol, bin, count(*) AS c FROM binned GROUP BY ALL),
spine AS (SELECT symbol, lo, hi, unnest(generate_series(1, 80)) AS bin FROM b)
SELECT s.symbol, s.bin::INTEGER AS bin, lo + (s.bin - 1) * ((hi - lo) / 80) AS bin_low,
       lo + s.bin * ((hi - lo) / 80) AS bin_high, coalesce(c, 0)::BIGINT AS count
FROM spine s LEFT JOIN counts USING (symbol, bin)
