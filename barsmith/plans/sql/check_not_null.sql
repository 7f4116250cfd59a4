-- One row per raw row and per NULL among the seven declared columns.
SELECT 'stock' AS column_name, * FROM market_bars WHERE stock IS NULL
UNION ALL SELECT 'open', * FROM market_bars WHERE open IS NULL
UNION ALL SELECT 'high', * FROM market_bars WHERE high IS NULL
UNION ALL SELECT 'low', * FROM market_bars WHERE low IS NULL
UNION ALL SELECT 'close', * FROM market_bars WHERE close IS NULL
UNION ALL SELECT 'volume', * FROM market_bars WHERE volume IS NULL
UNION ALL SELECT 'date', * FROM market_bars WHERE date IS NULL
