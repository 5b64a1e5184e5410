WITH trades AS (
  SELECT DISTINCT trade_id, symbol, ts, price, CASE WHEN price > 0 AND NOT isnan(price) THEN price END AS valid FROM ticks),
placed AS (
  SELECT *, lag(valid IGNORE NULLS) OVER w AS previous_price, lead(valid IGNORE NULLS) OVER w AS next_price
  FROM trades WINDOW w AS (PARTITION BY symbol ORDER BY ts, trade_id)),
judged AS (
  SELECT *, CASE WHEN valid IS NULL THEN 'invalid'
                 WHEN previous_price IS NOT NULL AND next_price IS NOT NULL AND (
                   price > 5 * greatest(previous_price, next_price) OR price < least(previous_price, next_price) / 5)
                 THEN 'outlier' END AS reason
  FROM placed)
SELECT trade_id, symbol, ts, price, previous_price, next_price, reason FROM judged WHERE reason IS NOT NULL
