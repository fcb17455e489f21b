WITH batch AS ({{clean_orders}})
SELECT * FROM batch
UNION ALL
SELECT * FROM curated_orders s
WHERE NOT EXISTS (
    SELECT 1 FROM batch b
    WHERE b.region = s.region AND b.year IS NOT DISTINCT FROM s.year
      AND b.month IS NOT DISTINCT FROM s.month)
