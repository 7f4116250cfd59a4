-- Symbols spelled several ways (case, surrounding spaces), with each spelling's row count.
WITH spelled AS (SELECT stock, COUNT(*) AS rows, upper(trim(stock)) AS symbol
                 FROM market_bars WHERE stock IS NOT NULL GROUP BY stock),
counted AS (SELECT *, COUNT(*) OVER (PARTITION BY symbol) AS spellings FROM spelled)
SELECT symbol, stock, rows, spellings FROM counted WHERE spellings > 1
