WITH {base}
SELECT symbol, ts, open, high, low, close, volume, fetch_id FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS rn FROM bars) WHERE rn <= 5
