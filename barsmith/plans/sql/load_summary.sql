-- Per load: rows, distinct stocks, newest bar not after the load time, lag in days.
SELECT load_id, MAX(loaded_at) AS loaded_at, COUNT(*) AS rows, COUNT(DISTINCT stock) AS stocks,
       MAX(CASE WHEN date <= loaded_at THEN date END) AS newest_date,
       CAST(date_diff('day', CAST(MAX(CASE WHEN date <= loaded_at THEN date END) AS DATE), CAST(MAX(loaded_at) AS DATE)) AS INTEGER) AS lag_days
FROM market_bars GROUP BY load_id
