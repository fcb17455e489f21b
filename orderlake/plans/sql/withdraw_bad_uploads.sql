WITH judged AS (
    SELECT *, (region = 'EU' AND date IN ('2026-09-18', '2026-09-19', '2026-09-20'))
              OR (region = 'US' AND date = '2026-10-05') AS is_faulty
    FROM raw_orders
), loaded AS ({{clean_orders}}),
remaining AS (
    WITH raw_orders AS (SELECT * EXCLUDE (is_faulty) FROM judged WHERE NOT is_faulty)
    FROM ({{clean_orders}})
)
SELECT remaining.*, (remaining.region, remaining.date) <> (loaded.region, loaded.date) AS replaced
FROM remaining JOIN loaded ON remaining.order_id IS NOT DISTINCT FROM loaded.order_id
