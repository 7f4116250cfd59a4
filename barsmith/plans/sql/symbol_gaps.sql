-- Weekdays with no current bar between each pair of consecutive current bars of a stock.
WITH current AS (
  SELECT stock, open, high, low, close, volume, date, load_id, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY stock, date
      ORDER BY loaded_at DESC, load_id DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
               open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) AS rn
    FROM market_bars WHERE stock IS NOT NULL AND date IS NOT NULL) t WHERE rn = 1),
pairs AS (SELECT stock, LAG(date) OVER (PARTITION BY stock ORDER BY date) AS gap_start, date AS gap_end FROM current),
counted AS (
  SELECT stock, gap_start, gap_end,
         (SELECT COUNT(*) FROM range(CAST(gap_start AS DATE) + INTERVAL 1 DAY, CAST(gap_end AS DATE), INTERVAL 1 DAY) r(d)
          WHERE isodow(d) <= 5) AS missing_weekdays
  FROM pairs WHERE gap_start IS NOT NULL)
SELECT * FROM counted WHERE missing_weekdays > 0
