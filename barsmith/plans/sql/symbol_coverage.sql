-- Per stock: current bars, their date range, missing closes, distinct loads carrying it.
WITH current AS (
  SELECT stock, open, high, low, close, volume, date, load_id, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY stock, date
      ORDER BY loaded_at DESC, load_id DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
               open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) AS rn
    FROM market_bars WHERE stock IS NOT NULL AND date IS NOT NULL) t WHERE rn = 1),
loads AS (SELECT stock, COUNT(DISTINCT load_id) AS loads FROM market_bars WHERE stock IS NOT NULL GROUP BY stock)
SELECT c.stock, COUNT(*) AS bars, MIN(date) AS first_date, MAX(date) AS last_date,
       COUNT(*) FILTER (WHERE close IS NULL) AS null_closes, MAX(l.loads) AS loads
FROM current c JOIN loads l USING (stock) GROUP BY c.stock
