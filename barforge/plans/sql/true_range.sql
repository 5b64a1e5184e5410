WITH {base}
SELECT symbol, ts, close,
       CASE WHEN lag(close) OVER w IS NULL THEN high - low
            ELSE greatest(high - low, abs(high - lag(close) OVER w), abs(low - lag(close) OVER w)) END AS true_range
FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY ts)
