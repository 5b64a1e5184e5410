WITH {base},
stamped AS (
  SELECT c.*, d.requested_at FROM cleaned_all c LEFT JOIN downloads d ON c.fetch_id = d.fetch_id),
won AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY requested_at DESC NULLS LAST, fetch_id DESC) AS rn
  FROM stamped)
SELECT symbol, ts, open, high, low, close, volume, fetch_id FROM won
WHERE rn = 1 AND ts >= TIMESTAMP '2021-01-01' AND ts < TIMESTAMP '2026-01-01'
