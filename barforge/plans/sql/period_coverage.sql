WITH {base}
SELECT symbol, min(ts) AS first_ts, max(ts) AS last_ts, count(*)::BIGINT AS bar_count, arg_max(close, ts) AS latest_close
FROM bars GROUP BY symbol
