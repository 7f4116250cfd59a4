-- A (stock, date) delivered more than once within one load.
SELECT stock, date, load_id, COUNT(*) AS rows
FROM market_bars WHERE stock IS NOT NULL AND date IS NOT NULL
GROUP BY stock, date, load_id HAVING COUNT(*) > 1
