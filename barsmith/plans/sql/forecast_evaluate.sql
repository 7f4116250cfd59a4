-- Per stock with at least 10 finite closes: the random walk with drift fitted without the newest 7
-- points, its 7 forecasts against them by step, and MAE, RMSE, MAPE and 95% interval coverage.
WITH current AS (
  SELECT stock, close, date FROM (
    SELECT *, row_number() OVER (PARTITION BY stock, date
      ORDER BY loaded_at DESC, load_id DESC, close DESC NULLS LAST) AS rn
    FROM market_bars WHERE stock IS NOT NULL AND date IS NOT NULL) t WHERE rn = 1),
pts AS (SELECT stock, date, close FROM current WHERE close IS NOT NULL AND isfinite(close)),
ranked AS (SELECT *, COUNT(*) OVER (PARTITION BY stock) AS cnt,
                  ROW_NUMBER() OVER (PARTITION BY stock ORDER BY date DESC) AS rk FROM pts),
train AS (SELECT stock, date, close FROM ranked WHERE cnt >= 10 AND rk > 7),
held AS (SELECT stock, 8 - rk AS h, close AS actual FROM ranked WHERE cnt >= 10 AND rk <= 7),
diffs AS (SELECT stock, date, close, close - LAG(close) OVER (PARTITION BY stock ORDER BY date) AS d FROM train),
m AS (SELECT stock, arg_max(close, date) AS y, CAST(COUNT(d) AS DOUBLE) AS n, SUM(d) AS s1, SUM(d * d) AS s2
      FROM diffs GROUP BY stock),
p AS (SELECT stock, y, s1 / n AS drift, sqrt(greatest((s2 - s1 * s1 / n) / (n - 1), 0)) AS sigma, n FROM m),
f AS (SELECT p.stock, h, y + h * drift AS fc, 1.959963984540054 * sigma * sqrt(h * (1 + h / n)) AS spread
      FROM p, range(1, 8) r(h)),
j AS (SELECT f.stock, f.h, fc, fc - spread AS lo, fc + spread AS hi, actual FROM f JOIN held USING (stock, h))
SELECT stock, 7 AS holdout, AVG(ABS(fc - actual)) AS mae, SQRT(AVG((fc - actual) * (fc - actual))) AS rmse,
       AVG(CASE WHEN actual <> 0 THEN ABS(fc - actual) / ABS(actual) * 100 END) AS mape,
       AVG(CASE WHEN actual >= lo AND actual <= hi THEN 1.0 ELSE 0.0 END) AS coverage
FROM j GROUP BY stock
