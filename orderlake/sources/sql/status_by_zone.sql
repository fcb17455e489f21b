SELECT region, status, count(uploaded) AS uploaded_rows, count(published) AS published_rows
FROM (SELECT region, status, 1 AS uploaded FROM raw_orders
      UNION ALL BY NAME
      SELECT region, status, 1 AS published FROM curated_orders)
GROUP BY region, status
