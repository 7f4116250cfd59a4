-- One random-walk-with-drift model per stock of the current bars; too-short series are skipped.
WITH current AS (
  SELECT stock, open, high, low, close, volume, date, load_id, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY stock, date
      ORDER BY loaded_at DESC, load_id DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
               open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) AS rn
    FROM market_bars WHERE stock IS NOT NULL AND date IS NOT NULL) t WHERE rn = 1),
pts AS (SELECT stock, date, close FROM current WHERE close IS NOT NULL AND isfinite(close)),
diffs AS (SELECT stock, date, close, close - LAG(close) OVER (PARTITION BY stock ORDER BY date) AS d FROM pts),
agg AS (SELECT stock, COUNT(*) AS n_points, MAX(date) AS last_date, arg_max(close, date) AS last_value,
               CAST(COUNT(d) AS DOUBLE) AS n, SUM(d) AS s1, SUM(d * d) AS s2 FROM diffs GROUP BY stock),
model AS (
  SELECT s.stock, COALESCE(a.n_points, 0) AS n_points, a.last_date,
         CASE WHEN COALESCE(a.n_points, 0) >= 3 THEN 'ok' ELSE 'too_short' END AS status,
         a.last_value, a.s1 / a.n AS drift, sqrt(greatest((a.s2 - a.s1 * a.s1 / a.n) / (a.n - 1), 0)) AS sigma, a.n AS n_diffs
  FROM (SELECT DISTINCT stock FROM current) s LEFT JOIN agg a USING (stock))
SELECT stock, n_points, last_date, status,
       CASE WHEN status = 'ok' THEN MAP {'last_value': last_value, 'drift': drift, 'sigma': sigma, 'n_diffs': n_diffs} END AS params
FROM model
