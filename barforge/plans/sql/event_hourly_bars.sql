SELECT event_type AS symbol, date_trunc('hour', ts)::TIMESTAMP AS hour,
       arg_min(value, (ts, event_id, value)) AS open, max(value) AS high, min(value) AS low,
       arg_max(value, (ts, event_id, value)) AS close, count(*)::BIGINT AS volume
FROM events WHERE ts IS NOT NULL AND event_type IS NOT NULL AND value IS NOT NULL
GROUP BY ALL
