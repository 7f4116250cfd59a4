-- Per load: rows and rows failing each row check, with today = 2027-01-10.
SELECT load_id, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE stock IS NULL OR date IS NULL) AS null_keys,
       COUNT(*) FILTER (WHERE close IS NULL) AS null_closes,
       COUNT(*) FILTER (WHERE close <= 0) AS nonpositive_closes,
       COUNT(*) FILTER (WHERE date > TIMESTAMP '2027-01-10 00:00:00') AS future_dates
FROM market_bars GROUP BY load_id
