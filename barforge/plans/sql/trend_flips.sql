WITH RECURSIVE {base},
series AS (SELECT symbol, ts, open, high, low, close, volume FROM bars),
{recur},
labelled AS (SELECT symbol, ts, rn, close, label, lag(label) OVER (PARTITION BY symbol ORDER BY rn) AS prev FROM shown),
flips AS (SELECT * FROM labelled WHERE prev IS NOT NULL AND label <> prev)
SELECT symbol, ts, close, label AS supertrend, prev AS previous_label,
       (rn - coalesce(lag(rn) OVER (PARTITION BY symbol ORDER BY rn), 1))::INTEGER AS bars_since
FROM flips
