-- Raw rows whose close is below zero.
SELECT * FROM market_bars WHERE close < 0
