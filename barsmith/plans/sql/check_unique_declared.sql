-- Non-null stock values and dates found in more than one raw row.
SELECT 'stock' AS column_name, stock AS value, COUNT(*) AS rows
FROM market_bars WHERE stock IS NOT NULL GROUP BY stock HAVING COUNT(*) > 1
UNION ALL
SELECT 'date', strftime(date, '%Y-%m-%d %H:%M:%S'), COUNT(*)
FROM market_bars WHERE date IS NOT NULL GROUP BY date HAVING COUNT(*) > 1
