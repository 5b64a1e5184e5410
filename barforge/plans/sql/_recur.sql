num AS (
  SELECT symbol, ts, open, high, low, close, volume,
         row_number() OVER w AS rn,
         close - lag(close) OVER w AS d,
         CASE WHEN lag(close) OVER w IS NULL THEN high - low
              ELSE greatest(high - low, abs(high - lag(close) OVER w), abs(low - lag(close) OVER w)) END AS tr,
         high - lag(high) OVER w AS up, lag(low) OVER w - low AS down
  FROM series WINDOW w AS (PARTITION BY symbol ORDER BY ts)),
num2 AS (
  SELECT *, CASE WHEN up > down AND up > 0 THEN up ELSE 0 END AS pdm,
            CASE WHEN down > up AND down > 0 THEN down ELSE 0 END AS mdm
  FROM num),
rec AS (
  SELECT symbol, rn, close,
         close AS e20, close AS e50, close AS e200, close AS e12, close AS e26, 0.0::DOUBLE AS sig,
         NULL::DOUBLE AS g, NULL::DOUBLE AS l, 0 AS ng,
         tr AS atr14, 1 AS ntr, tr AS atr10, pdm AS sp, mdm AS sm,
         NULL::DOUBLE AS fu, NULL::DOUBLE AS fl, 'Bullish' AS label
  FROM num2 WHERE rn = 1
  UNION ALL
  SELECT n.symbol, n.rn, n.close,
         (1 - 2.0 / 21) * r.e20 + 2.0 / 21 * n.close,
         (1 - 2.0 / 51) * r.e50 + 2.0 / 51 * n.close,
         (1 - 2.0 / 201) * r.e200 + 2.0 / 201 * n.close,
         (1 - 2.0 / 13) * r.e12 + 2.0 / 13 * n.close,
         (1 - 2.0 / 27) * r.e26 + 2.0 / 27 * n.close,
         0.8 * r.sig + 0.2 * (((1 - 2.0 / 13) * r.e12 + 2.0 / 13 * n.close)
                              - ((1 - 2.0 / 27) * r.e26 + 2.0 / 27 * n.close)),
         CASE WHEN r.g IS NULL THEN greatest(n.d, 0) ELSE (1 - 1.0 / 14) * r.g + 1.0 / 14 * greatest(n.d, 0) END,
         CASE WHEN r.l IS NULL THEN greatest(-n.d, 0) ELSE (1 - 1.0 / 14) * r.l + 1.0 / 14 * greatest(-n.d, 0) END,
         r.ng + 1,
         (1 - 1.0 / 14) * r.atr14 + 1.0 / 14 * n.tr,
         r.ntr + 1,
         0.9 * r.atr10 + 0.1 * n.tr,
         (1 - 1.0 / 14) * r.sp + 1.0 / 14 * n.pdm,
         (1 - 1.0 / 14) * r.sm + 1.0 / 14 * n.mdm,
         CASE WHEN r.fu IS NULL THEN
                CASE WHEN r.ntr + 1 >= 10 THEN (n.high + n.low) / 2 + 3 * (0.9 * r.atr10 + 0.1 * n.tr) END
              WHEN (n.high + n.low) / 2 + 3 * (0.9 * r.atr10 + 0.1 * n.tr) < r.fu OR r.close > r.fu
                THEN (n.high + n.low) / 2 + 3 * (0.9 * r.atr10 + 0.1 * n.tr)
              ELSE r.fu END,
         CASE WHEN r.fl IS NULL THEN
                CASE WHEN r.ntr + 1 >= 10 THEN (n.high + n.low) / 2 - 3 * (0.9 * r.atr10 + 0.1 * n.tr) END
              WHEN (n.high + n.low) / 2 - 3 * (0.9 * r.atr10 + 0.1 * n.tr) > r.fl OR r.close < r.fl
                THEN (n.high + n.low) / 2 - 3 * (0.9 * r.atr10 + 0.1 * n.tr)
              ELSE r.fl END,
         CASE WHEN r.fu IS NULL THEN 'Bullish'
              WHEN n.close > r.fu THEN 'Bullish'
              WHEN n.close < r.fl THEN 'Bearish'
              ELSE r.label END
  FROM rec r JOIN num2 n ON n.symbol = r.symbol AND n.rn = r.rn + 1),
shown AS (
  SELECT r.*, n.ts,
         r.e12 - r.e26 AS macd,
         CASE WHEN r.ng >= 14 AND r.g + r.l > 0 THEN 100 * r.g / (r.g + r.l) END AS rsi14,
         CASE WHEN r.ntr >= 14 THEN r.atr14 END AS atr14s,
         CASE WHEN r.ntr >= 14 AND r.atr14 <> 0 THEN 100 * r.sp / r.atr14 END AS plus_di,
         CASE WHEN r.ntr >= 14 AND r.atr14 <> 0 THEN 100 * r.sm / r.atr14 END AS minus_di
  FROM rec r JOIN num2 n USING (symbol, rn)),
dxs AS (
  SELECT *, CASE WHEN plus_di + minus_di <> 0 THEN 100 * abs(plus_di - minus_di) / (plus_di + minus_di) END AS dx
  FROM shown),
adx_rec AS (
  SELECT symbol, rn, dx AS y, CASE WHEN dx IS NULL THEN 0 ELSE 1 END AS nobs, 0 AS k FROM dxs WHERE rn = 1
  UNION ALL
  SELECT n.symbol, n.rn,
         CASE WHEN n.dx IS NULL THEN r.y
              WHEN r.y IS NULL THEN n.dx
              ELSE (pow(1 - 1.0 / 14, r.k + 1) * r.y + 1.0 / 14 * n.dx) / (pow(1 - 1.0 / 14, r.k + 1) + 1.0 / 14) END,
         r.nobs + CASE WHEN n.dx IS NULL THEN 0 ELSE 1 END,
         CASE WHEN n.dx IS NULL AND r.y IS NOT NULL THEN r.k + 1 ELSE 0 END
  FROM adx_rec r JOIN dxs n ON n.symbol = r.symbol AND n.rn = r.rn + 1),
adxs AS (SELECT symbol, rn, CASE WHEN nobs >= 14 THEN y END AS adx FROM adx_rec)
