WITH RECURSIVE {base},
series AS (SELECT symbol, ts, open, high, low, close, volume FROM bars),
{recur}
SELECT symbol, ts, close, atr14s AS atr14 FROM shown
