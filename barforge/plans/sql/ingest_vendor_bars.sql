SELECT r.fetch_id, r.seq, r.symbol, r.bar_date, r.open, r.high, r.low, r.close, r.adj_close, r.volume,
       d.requested_at
FROM raw_bars r LEFT JOIN (SELECT fetch_id, any_value(requested_at) AS requested_at FROM downloads GROUP BY fetch_id) d
  ON r.fetch_id = d.fetch_id
