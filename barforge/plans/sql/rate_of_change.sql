WITH {base}
SELECT symbol, ts, close,
       (close / nullif(lag(close, 10) OVER (PARTITION BY symbol ORDER BY ts), 0) - 1) * 100 AS roc
FROM bars
