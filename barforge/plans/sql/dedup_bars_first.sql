WITH {base}
SELECT fetch_id, seq, symbol, ts, open, high, low, close, volume FROM deduped
