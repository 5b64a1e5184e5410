WITH {base},
judged AS (
  SELECT r.fetch_id, r.seq, r.symbol, r.bar_date,
         CASE WHEN r.fate0 IS NOT NULL THEN r.fate0
              WHEN f.open IS NULL OR f.high IS NULL OR f.low IS NULL OR f.close IS NULL THEN 'incomplete'
              WHEN f.high < f.low THEN 'inverted' END AS reason,
         CASE WHEN r.fate0 IS NULL THEN f.open ELSE r.open END AS open,
         CASE WHEN r.fate0 IS NULL THEN f.high ELSE r.high END AS high,
         CASE WHEN r.fate0 IS NULL THEN f.low ELSE r.low END AS low,
         CASE WHEN r.fate0 IS NULL THEN f.close ELSE r.close END AS close,
         CASE WHEN r.fate0 IS NULL THEN f.volume ELSE r.volume END AS volume
  FROM ranked r LEFT JOIN filled f ON r.fetch_id = f.fetch_id AND r.seq = f.seq AND r.fate0 IS NULL)
SELECT fetch_id, seq, symbol, bar_date, reason, open, high, low, close, volume
FROM judged WHERE reason IS NOT NULL
