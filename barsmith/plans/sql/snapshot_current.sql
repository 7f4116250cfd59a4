-- The open version of every id: latest valid_from, then greatest close.
SELECT id, stock, date, close, moving_avg_7d, moving_avg_30d, valid_from FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY valid_from DESC, close DESC NULLS LAST,
                               stock DESC NULLS LAST, date DESC NULLS LAST,
                               moving_avg_7d DESC NULLS LAST, moving_avg_30d DESC NULLS LAST) AS rn
  FROM bar_snapshots WHERE id IS NOT NULL AND valid_to IS NULL) t
WHERE rn = 1
