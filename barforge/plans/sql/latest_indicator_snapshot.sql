WITH RECURSIVE {base},
series AS (SELECT symbol, ts, open, high, low, close, volume FROM bars),
{recur},
{features}
SELECT * EXCLUDE (rk) FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS rk FROM feat) WHERE rk = 1
