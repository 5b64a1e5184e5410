WITH RECURSIVE {base},
series AS (SELECT symbol, ts, open, high, low, close, volume FROM bars),
{recur},
{features},
plotted(panel, series) AS (VALUES
  ('candles', 'open'), ('candles', 'high'), ('candles', 'low'), ('candles', 'close'), ('candles', 'ema20'), ('candles', 'ema50'),
  ('candles', 'ema200'), ('trend', 'close'), ('trend', 'sma20'), ('trend', 'sma50'), ('rsi', 'rsi14'), ('macd', 'macd'),
  ('macd', 'signal'), ('macd', 'macd_histogram'), ('bollinger', 'close'), ('bollinger', 'bb_upper'), ('bollinger', 'bb_middle'),
  ('bollinger', 'bb_lower'), ('volatility', 'historical_volatility')),
long AS (
  UNPIVOT (SELECT * EXCLUDE (supertrend) FROM feat) ON COLUMNS(* EXCLUDE (symbol, ts)) INTO NAME series VALUE value)
SELECT symbol, ts, panel, series, CASE WHEN panel = 'volatility' THEN 100 * value ELSE value END AS value
FROM long JOIN plotted USING (series)
