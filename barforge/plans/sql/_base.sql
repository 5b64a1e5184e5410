parsed AS (
  SELECT fetch_id, seq, symbol, bar_date,
         CASE WHEN regexp_full_match(trim(bar_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?')
              THEN try_strptime(substr(trim(bar_date), 1, 10), '%Y-%m-%d') END AS ts,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
  FROM raw_bars),
ranked AS (
  SELECT *, CASE WHEN ts IS NULL THEN 'bad_date'
                 WHEN row_number() OVER (PARTITION BY fetch_id, ts ORDER BY seq) > 1 THEN 'duplicate' END AS fate0
  FROM parsed),
deduped AS (SELECT * EXCLUDE (fate0) FROM ranked WHERE fate0 IS NULL),
filled AS (
  SELECT fetch_id, seq, symbol, ts,
         last_value(open IGNORE NULLS) OVER w AS open,
         last_value(high IGNORE NULLS) OVER w AS high,
         last_value(low IGNORE NULLS) OVER w AS low,
         last_value(close IGNORE NULLS) OVER w AS close,
         coalesce(volume, 0) AS volume
  FROM deduped
  WINDOW w AS (PARTITION BY fetch_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
cleaned_all AS (
  SELECT * FROM filled
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND high >= low),
latest AS (
  SELECT symbol, fetch_id FROM (
    SELECT symbol, fetch_id, row_number() OVER (PARTITION BY symbol ORDER BY requested_at DESC, fetch_id DESC) AS rn
    FROM downloads WHERE status = 'ok') WHERE rn = 1),
bars AS (
  SELECT c.symbol, c.ts, c.open, c.high, c.low, c.close, c.volume, c.fetch_id
  FROM cleaned_all c JOIN latest l ON c.fetch_id = l.fetch_id),
rets AS (
  SELECT *, close / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY ts), 0) - 1 AS r
  FROM bars)
