SELECT region, year, month, count(*) AS row_count, count(DISTINCT order_id) AS order_count,
       min(order_date_parsed) AS first_order_at, max(order_date_parsed) AS last_order_at
FROM curated_orders
GROUP BY region, year, month
