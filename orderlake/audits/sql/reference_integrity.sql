SELECT r.region, r.date, count(*) AS row_count,
       count(*) - count(r.store_id) AS missing_store,
       count(r.store_id) - count(s.store_id) AS unknown_store,
       count(*) FILTER (s.region <> r.region) AS wrong_region,
       count(*) - count(r.product_id) AS missing_product,
       count(r.product_id) - count(p.product_id) AS unknown_product,
       count(*) FILTER (p.product_name <> r.product_name) AS name_mismatch
FROM raw_orders r
LEFT JOIN stores s ON s.store_id = r.store_id
LEFT JOIN products p ON p.product_id = r.product_id
GROUP BY r.region, r.date
