WITH ids AS (
    SELECT order_id, count(*) FILTER (is_raw) AS raw_rows, count(*) FILTER (NOT is_raw) AS stored_rows
    FROM (SELECT order_id, true AS is_raw FROM raw_orders
          UNION ALL
          SELECT order_id, false FROM curated_orders)
    WHERE order_id IS NOT NULL
    GROUP BY order_id
),
respelled AS (
    SELECT * EXCLUDE (digits),
           CASE WHEN regexp_full_match(digits, '[0-9a-f]{32}') THEN concat_ws(
               '-', digits[1:8], digits[9:12], digits[13:16], digits[17:20], digits[21:32])
           END AS canonical_id
    FROM (SELECT *, lower(replace(trim(order_id, ' '), '-', '')) AS digits FROM ids)
)
SELECT *, coalesce(canonical_id IN (SELECT order_id FROM ids), false) AS has_twin
FROM respelled
WHERE order_id IS DISTINCT FROM canonical_id
