WITH RECURSIVE {base},
series AS (SELECT symbol, ts, open, high, low, close, volume FROM bars),
{recur}
SELECT d.symbol, d.ts, d.close, a.adx FROM dxs d JOIN adxs a USING (symbol, rn)
