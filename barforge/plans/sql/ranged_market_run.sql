WITH RECURSIVE {base},
won AS (
  SELECT c.*, row_number() OVER (PARTITION BY c.symbol, c.ts ORDER BY d.requested_at DESC NULLS LAST, c.fetch_id DESC) AS rn
  FROM cleaned_all c LEFT JOIN downloads d ON c.fetch_id = d.fetch_id),
series AS (
  SELECT symbol, date_trunc('week', ts)::TIMESTAMP AS ts, arg_min(open, won.ts) AS open, max(high) AS high, min(low) AS low,
         arg_max(close, won.ts) AS close, sum(volume) AS volume
  FROM won WHERE rn = 1 AND won.ts >= TIMESTAMP '2016-10-25' AND won.ts < TIMESTAMP '2026-10-23' GROUP BY symbol, date_trunc('week', won.ts)),
{recur},
{features}
SELECT * FROM feat
