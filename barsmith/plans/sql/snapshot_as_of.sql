-- The version of each id valid at 2026-10-15 00:00:00.
SELECT id, stock, date, close, moving_avg_7d, moving_avg_30d, valid_from, valid_to FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY valid_from DESC, close DESC NULLS LAST,
                               valid_to DESC NULLS LAST, stock DESC NULLS LAST, date DESC NULLS LAST,
                               moving_avg_7d DESC NULLS LAST, moving_avg_30d DESC NULLS LAST) AS rn
  FROM bar_snapshots
  WHERE id IS NOT NULL AND valid_from <= TIMESTAMP '2026-10-15 00:00:00'
    AND (valid_to IS NULL OR valid_to > TIMESTAMP '2026-10-15 00:00:00')) t
WHERE rn = 1
