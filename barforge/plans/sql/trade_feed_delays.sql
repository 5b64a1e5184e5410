WITH trades AS (
  SELECT venue, ts::DATE AS day, trade_id, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay, count(*) AS reports
  FROM ticks GROUP BY ALL)
SELECT venue, day, sum(reports)::BIGINT AS reports, count(*)::BIGINT AS trades, quantile_disc(delay, 0.5) AS delay_p50,
       quantile_disc(delay, 0.99) AS delay_p99, max(delay) AS delay_max
FROM trades GROUP BY venue, day
