WITH categories AS (
    SELECT region, column_name, value, count(*) FILTER (is_upload) AS uploaded,
           count(*) FILTER (NOT is_upload) AS published
    FROM (SELECT region, status, payment_method, currency, store_id, product_id, true AS is_upload
          FROM raw_orders
          UNION ALL
          SELECT region, status, payment_method, currency, store_id, product_id, false
          FROM curated_orders)
    UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (status, payment_method, currency, store_id, product_id))
    WHERE region IN (SELECT region FROM raw_orders INTERSECT SELECT region FROM curated_orders)
    GROUP BY region, column_name, value
),
shares AS (
    SELECT *, (uploaded + 0.5) / sum(uploaded + 0.5) OVER whole AS u,
           (published + 0.5) / sum(published + 0.5) OVER whole AS h
    FROM categories
    WINDOW whole AS (PARTITION BY region, column_name)
)
SELECT region, column_name, count(*) AS category_count,
       count(*) FILTER (published = 0) AS new_categories,
       count(*) FILTER (uploaded = 0) AS vanished_categories,
       sum((u - h) * ln(u / h)) AS stability_index
FROM shares
GROUP BY region, column_name
