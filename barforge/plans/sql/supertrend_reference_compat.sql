WITH {base}
SELECT symbol, ts, close, 'Bullish' AS supertrend FROM bars
