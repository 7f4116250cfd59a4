-- Ids added, dropped or with a changed close between two runs; an id repeated within a run
-- counts once, with its greatest close.
WITH r1 AS (SELECT id, MAX(close) AS close FROM bar_snapshots WHERE id IS NOT NULL AND updated_at = TIMESTAMP '2026-11-30 23:12:15.090871' GROUP BY id),
r2 AS (SELECT id, MAX(close) AS close FROM bar_snapshots WHERE id IS NOT NULL AND updated_at = TIMESTAMP '2026-12-31 23:09:58.446213' GROUP BY id)
SELECT COALESCE(r1.id, r2.id) AS id,
       CASE WHEN r1.id IS NULL THEN 'added' WHEN r2.id IS NULL THEN 'dropped' ELSE 'changed' END AS change,
       r1.close AS old_close, r2.close AS new_close
FROM r1 FULL OUTER JOIN r2 ON r1.id = r2.id
WHERE r1.id IS NULL OR r2.id IS NULL OR r1.close IS DISTINCT FROM r2.close
