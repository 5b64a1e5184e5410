WITH RECURSIVE trades AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trade_id) AS k FROM ticks) WHERE k = 1),
series AS (
  SELECT symbol, date_trunc('hour', ts) AS ts, arg_min(price, (ts, trade_id)) AS open, max(price) AS high,
         min(price) AS low, arg_max(price, (ts, trade_id)) AS close, sum(coalesce(size, 0))::BIGINT AS volume
  FROM trades GROUP BY ALL),
{recur},
{features}
SELECT * FROM feat
