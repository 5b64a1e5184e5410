WITH RECURSIVE {base},
series AS (SELECT symbol, ts, open, high, low, close, volume FROM bars),
{recur},
{features}
SELECT * FROM feat
