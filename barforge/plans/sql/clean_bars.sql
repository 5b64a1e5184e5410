WITH {base}
SELECT symbol, ts, open, high, low, close, volume, fetch_id FROM bars
