WITH trades AS (SELECT DISTINCT trade_id, symbol, ts, price FROM ticks),
traded AS (SELECT symbol, date_trunc('hour', ts) AS hour, count(*) AS trades FROM trades GROUP BY ALL),
opened AS (
  SELECT DISTINCT symbol, venue, unnest(generate_series(
    date_trunc('hour', opens_at), date_trunc('hour', closes_at - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS hour
  FROM sessions),
venues AS (SELECT symbol, hour, count(*) AS open_venues FROM opened GROUP BY ALL),
hours AS (
  SELECT symbol, hour, coalesce(open_venues, 0)::BIGINT AS open_venues, coalesce(trades, 0)::BIGINT AS trades
  FROM venues FULL JOIN traded USING (symbol, hour))
SELECT h.symbol, h.hour, open_venues, trades,
       CASE WHEN trades = 0 THEN 'quiet' WHEN open_venues > 0 THEN 'traded' ELSE 'off_session' END AS status,
       (SELECT arg_max(price, (ts, trade_id)) FROM trades t
        WHERE t.symbol = h.symbol AND t.ts < h.hour + INTERVAL 1 HOUR) AS last_price
FROM hours h
