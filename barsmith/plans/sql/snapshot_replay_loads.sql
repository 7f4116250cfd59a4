-- Close-revision history from replaying every load in time order.
WITH r AS (SELECT DISTINCT stock || '_' || strftime(date, '%Y-%m-%d %H:%M:%S') AS id, stock, date, close, load_id, loaded_at
           FROM market_bars WHERE stock IS NOT NULL AND date IS NOT NULL),
o AS (SELECT *, LAG(close) OVER w AS prev, ROW_NUMBER() OVER w AS rn FROM r
      WINDOW w AS (PARTITION BY id ORDER BY loaded_at, load_id, close NULLS FIRST)),
s AS (SELECT * FROM o WHERE rn = 1 OR prev IS DISTINCT FROM close)
SELECT id, stock, date, close, load_id, loaded_at AS valid_from,
       LEAD(loaded_at) OVER (PARTITION BY id ORDER BY loaded_at, load_id, close NULLS FIRST) AS valid_to
FROM s
