-- Raw rows dated after 2027-01-10 00:00:00.
SELECT * FROM market_bars WHERE date > TIMESTAMP '2027-01-10 00:00:00'
