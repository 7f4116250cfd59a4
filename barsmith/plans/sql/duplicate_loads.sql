-- Loads whose rows include an exact repeat (NULL equal to NULL, as in grouping).
WITH per_row AS (
  SELECT stock, open, high, low, close, volume, date, load_id, loaded_at, COUNT(*) AS n
  FROM market_bars GROUP BY stock, open, high, low, close, volume, date, load_id, loaded_at)
SELECT load_id, MAX(loaded_at) AS loaded_at, CAST(SUM(n) AS BIGINT) AS rows, COUNT(*) AS distinct_rows
FROM per_row GROUP BY load_id HAVING SUM(n) > COUNT(*)
