SELECT CASE grouping(region, year, month)
           WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'region' ELSE 'currency' END AS grain,
       currency_clean, region, year, month, count(*) AS order_count,
       count(DISTINCT customer_id) AS customer_count, {{revenue}} AS revenue
FROM curated_orders
WHERE status = 'completed'
GROUP BY currency_clean, ROLLUP (region, year, month)
