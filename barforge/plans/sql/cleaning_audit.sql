WITH {base},
fates AS (
  SELECT r.fetch_id, r.seq, r.symbol, r.fate0,
         CASE WHEN r.fate0 IS NULL THEN (r.open IS NULL)::INT + (r.high IS NULL)::INT + (r.low IS NULL)::INT
                                   + (r.close IS NULL)::INT + (r.volume IS NULL)::INT ELSE 0 END AS missing,
         f.open AS f_open, f.high AS f_high, f.low AS f_low, f.close AS f_close
  FROM ranked r LEFT JOIN filled f ON r.fetch_id = f.fetch_id AND r.seq = f.seq AND r.fate0 IS NULL),
judged AS (
  SELECT *, CASE WHEN fate0 IS NOT NULL THEN fate0
                 WHEN f_open IS NULL OR f_high IS NULL OR f_low IS NULL OR f_close IS NULL THEN 'incomplete'
                 WHEN f_high < f_low THEN 'inverted' ELSE 'kept' END AS fate
  FROM fates)
SELECT fetch_id, any_value(symbol) AS symbol, count(*)::BIGINT AS rows_in,
       count(*) FILTER (WHERE fate = 'bad_date')::BIGINT AS bad_dates,
       count(*) FILTER (WHERE fate = 'duplicate')::BIGINT AS duplicates,
       sum(missing)::BIGINT AS missing_before,
       0::BIGINT AS missing_after,
       count(*) FILTER (WHERE fate = 'incomplete')::BIGINT AS incomplete_dropped,
       count(*) FILTER (WHERE fate = 'inverted')::BIGINT AS inverted_dropped,
       count(*) FILTER (WHERE fate = 'kept')::BIGINT AS rows_out
FROM judged GROUP BY fetch_id
