-- EMA 20, 50 and 200 of each symbol's trade prices, trade by trade in (ts, trade_id) order,
-- seeded with the first price; repeated reports count once, unpriced trades get NULL.
WITH RECURSIVE trades AS (
  SELECT DISTINCT trade_id, symbol, ts, price FROM ticks),
priced AS (
  SELECT symbol, trade_id, price,
         row_number() OVER (PARTITION BY symbol ORDER BY ts, trade_id) AS rn
  FROM trades WHERE price IS NOT NULL AND NOT isnan(price)),
rec AS (
  SELECT symbol, rn, trade_id, price AS e20, price AS e50, price AS e200
  FROM priced WHERE rn = 1
  UNION ALL
  SELECT p.symbol, p.rn, p.trade_id,
         (1 - 2.0 / 21) * r.e20 + 2.0 / 21 * p.price,
         (1 - 2.0 / 51) * r.e50 + 2.0 / 51 * p.price,
         (1 - 2.0 / 201) * r.e200 + 2.0 / 201 * p.price
  FROM rec r JOIN priced p ON p.symbol = r.symbol AND p.rn = r.rn + 1)
SELECT t.symbol, t.ts, t.trade_id, t.price,
       r.e20::DOUBLE AS ema20, r.e50::DOUBLE AS ema50, r.e200::DOUBLE AS ema200
FROM trades t LEFT JOIN rec r ON r.symbol = t.symbol AND r.trade_id = t.trade_id
