-- Failures of the ten row-level checks over every raw row, today = 2027-01-10.
SELECT 'not_null_stock' AS check_name, COUNT(*) FILTER (WHERE stock IS NULL) AS failures FROM market_bars
UNION ALL SELECT 'not_null_open', COUNT(*) FILTER (WHERE open IS NULL) FROM market_bars
UNION ALL SELECT 'not_null_high', COUNT(*) FILTER (WHERE high IS NULL) FROM market_bars
UNION ALL SELECT 'not_null_low', COUNT(*) FILTER (WHERE low IS NULL) FROM market_bars
UNION ALL SELECT 'not_null_close', COUNT(*) FILTER (WHERE close IS NULL) FROM market_bars
UNION ALL SELECT 'not_null_volume', COUNT(*) FILTER (WHERE volume IS NULL) FROM market_bars
UNION ALL SELECT 'not_null_date', COUNT(*) FILTER (WHERE date IS NULL) FROM market_bars
UNION ALL SELECT 'future_date', COUNT(*) FILTER (WHERE date > TIMESTAMP '2027-01-10 00:00:00') FROM market_bars
UNION ALL SELECT 'close_positive', COUNT(*) FILTER (WHERE close <= 0) FROM market_bars
UNION ALL SELECT 'close_not_negative', COUNT(*) FILTER (WHERE close < 0) FROM market_bars
