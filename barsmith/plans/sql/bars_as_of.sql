-- Current bars from loads made up to 2026-06-30 23:59:59.
WITH current AS (
  SELECT stock, open, high, low, close, volume, date, load_id, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY stock, date
      ORDER BY loaded_at DESC, load_id DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
               open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) AS rn
    FROM market_bars WHERE loaded_at <= TIMESTAMP '2026-06-30 23:59:59' AND stock IS NOT NULL AND date IS NOT NULL) t WHERE rn = 1)
SELECT * FROM current
