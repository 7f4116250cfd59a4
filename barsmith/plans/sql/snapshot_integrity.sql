-- Ids with several open versions, two versions sharing an instant, or a reversed interval.
WITH v AS (SELECT *, ROW_NUMBER() OVER () AS k, COALESCE(valid_to, TIMESTAMP '9999-12-31 23:59:59') AS e
           FROM bar_snapshots WHERE id IS NOT NULL),
overlap AS (SELECT DISTINCT a.id FROM v a JOIN v b ON a.id = b.id AND a.k < b.k
            WHERE GREATEST(a.valid_from, b.valid_from) < LEAST(a.e, b.e)),
stats AS (SELECT id, COUNT(*) AS versions, COUNT(*) FILTER (WHERE valid_to IS NULL) AS open_versions,
                 COUNT(*) FILTER (WHERE valid_to <= valid_from) AS reversed
          FROM v GROUP BY id)
SELECT id, versions, open_versions FROM stats
WHERE open_versions > 1 OR reversed > 0 OR id IN (SELECT id FROM overlap)
