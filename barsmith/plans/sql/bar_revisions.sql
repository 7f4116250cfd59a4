-- Bars whose delivered close took two or more distinct values.
WITH keyed AS (SELECT * FROM market_bars WHERE stock IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL),
firsts AS (SELECT stock, date, close AS first_close FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY stock, date ORDER BY loaded_at, load_id, close) AS rn FROM keyed) t WHERE rn = 1),
lasts AS (SELECT stock, date, close AS latest_close FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY stock, date ORDER BY loaded_at DESC, load_id DESC, close DESC) AS rn FROM keyed) t WHERE rn = 1),
counts AS (SELECT stock, date, COUNT(DISTINCT close) AS versions FROM keyed GROUP BY stock, date HAVING COUNT(DISTINCT close) >= 2)
SELECT c.stock, c.date, c.versions, f.first_close, l.latest_close
FROM counts c JOIN firsts f USING (stock, date) JOIN lasts l USING (stock, date)
