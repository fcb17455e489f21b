WITH uploaded AS (
    SELECT order_id, customer_id, product_id, quantity, order_date, status, region FROM raw_orders
),
published AS (
    SELECT order_id, customer_id, product_id, quantity, order_date, status, region FROM curated_orders
),
one_sided AS ((FROM uploaded EXCEPT FROM published) UNION (FROM published EXCEPT FROM uploaded))
SELECT order_id, coalesce(r.n, 0) AS raw_rows, coalesce(s.n, 0) AS stored_rows,
       CASE WHEN s.n IS NULL THEN 'raw_only' WHEN r.n IS NULL THEN 'stored_only'
            WHEN order_id IN (SELECT order_id FROM one_sided) THEN 'differs' ELSE 'same' END AS verdict
FROM (SELECT order_id, count(*) AS n FROM uploaded GROUP BY order_id) r
FULL JOIN (SELECT order_id, count(*) AS n FROM published GROUP BY order_id) s USING (order_id)
WHERE order_id IS NOT NULL
