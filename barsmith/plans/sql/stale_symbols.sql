-- Symbols whose newest current bar lags the table's newest bar (not after 2027-01-10) by over 5 weekdays.
WITH current AS (
  SELECT stock, open, high, low, close, volume, date, load_id, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY stock, date
      ORDER BY loaded_at DESC, load_id DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
               open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) AS rn
    FROM market_bars WHERE stock IS NOT NULL AND date IS NOT NULL) t WHERE rn = 1),
newest AS (SELECT MAX(date) AS d FROM current WHERE date <= TIMESTAMP '2027-01-10 00:00:00'),
last AS (SELECT stock, MAX(date) AS last_date FROM current GROUP BY stock),
lag AS (
  SELECT l.stock, l.last_date,
         (SELECT COUNT(*) FROM range(CAST(l.last_date AS DATE), CAST(n.d AS DATE), INTERVAL 1 DAY) r(x)
          WHERE isodow(x) <= 5) AS weekdays_behind
  FROM last l, newest n)
SELECT stock, last_date, weekdays_behind FROM lag WHERE weekdays_behind > 5
