SELECT region, date,
       count(*) AS rows_before,
       count(DISTINCT [order_id]) AS rows_after,
       count(*) - count(DISTINCT [order_id]) AS duplicates_removed,
       count(*) - count(DISTINCT (order_id, customer_id, product_id, product_name, quantity,
                                  unit_price, currency, order_date, store_id, payment_method,
                                  status)) AS exact_repeats
FROM raw_orders
GROUP BY GROUPING SETS ((region, date), ())
