WITH trades AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trade_id) AS k FROM ticks) WHERE k = 1),
iv AS (SELECT * FROM (VALUES ('1h', 'hour'), ('1d', 'day'), ('1wk', 'week')) t(interval, unit))
SELECT interval, symbol, date_trunc(unit, ts) AS bucket_start, arg_min(price, (ts, trade_id)) AS open,
       max(price) AS high, min(price) AS low, arg_max(price, (ts, trade_id)) AS close,
       sum(coalesce(size, 0))::BIGINT AS volume, count(*)::BIGINT AS trades
FROM trades, iv GROUP BY interval, symbol, date_trunc(unit, ts)
