WITH {base}
SELECT symbol, date_trunc('week', ts)::TIMESTAMP AS week_start, arg_min(open, ts) AS open, max(high) AS high,
       min(low) AS low, arg_max(close, ts) AS close, sum(volume) AS volume, count(*)::BIGINT AS bars
FROM bars GROUP BY ALL
