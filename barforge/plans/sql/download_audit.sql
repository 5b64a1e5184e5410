SELECT d.symbol, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE status = 'ok')::BIGINT AS ok,
       count(*) FILTER (WHERE status = 'empty')::BIGINT AS empty,
       count(*) FILTER (WHERE status = 'failed')::BIGINT AS failed,
       sum(attempts)::BIGINT AS total_attempts,
       count(*) FILTER (WHERE attempts > 1)::BIGINT AS retried,
       max(requested_at) FILTER (WHERE status = 'ok') AS last_ok_at,
       max(requested_at) AS last_requested_at,
       coalesce(d.symbol IN (SELECT symbol FROM instruments WHERE symbol IS NOT NULL), false) AS in_instruments
FROM downloads d GROUP BY d.symbol
