-- Raw rows whose close is zero or negative.
SELECT * FROM market_bars WHERE close <= 0
