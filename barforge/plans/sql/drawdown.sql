WITH {base},
peaks AS (SELECT symbol, ts, close, max(close) OVER (PARTITION BY symbol ORDER BY ts) AS peak FROM bars),
falls AS (SELECT *, CASE WHEN close > 0 THEN close / peak - 1 END AS drawdown FROM peaks),
worst AS (
  SELECT symbol, ts AS max_drawdown_end, drawdown AS max_drawdown, peak AS top FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY drawdown, ts) AS k FROM falls WHERE drawdown IS NOT NULL)
  WHERE k = 1),
starts AS (
  SELECT w.symbol, min(f.ts) AS max_drawdown_start FROM worst w JOIN falls f ON f.symbol = w.symbol AND f.close = w.top
  GROUP BY w.symbol)
SELECT f.symbol, f.ts, f.close, f.peak, f.drawdown, max_drawdown, max_drawdown_start, max_drawdown_end
FROM falls f LEFT JOIN worst USING (symbol) LEFT JOIN starts USING (symbol)
