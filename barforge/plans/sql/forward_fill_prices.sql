WITH {base}
SELECT fetch_id, seq, symbol, ts, open, high, low, close, volume FROM filled
WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
