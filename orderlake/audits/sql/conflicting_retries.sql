SELECT order_id, count(*) AS copy_count,
       count(DISTINCT (customer_id, product_id, product_name, quantity, unit_price, currency,
                       order_date, store_id, payment_method, status, region)) AS version_count,
       count(DISTINCT upload_id) AS upload_count,
       concat_ws(',',
           if(count(DISTINCT [customer_id]) > 1, 'customer_id', NULL),
           if(count(DISTINCT [product_id]) > 1, 'product_id', NULL),
           if(count(DISTINCT [product_name]) > 1, 'product_name', NULL),
           if(count(DISTINCT [quantity]) > 1, 'quantity', NULL),
           if(count(DISTINCT [unit_price]) > 1, 'unit_price', NULL),
           if(count(DISTINCT [currency]) > 1, 'currency', NULL),
           if(count(DISTINCT [order_date]) > 1, 'order_date', NULL),
           if(count(DISTINCT [store_id]) > 1, 'store_id', NULL),
           if(count(DISTINCT [payment_method]) > 1, 'payment_method', NULL),
           if(count(DISTINCT [status]) > 1, 'status', NULL),
           if(count(DISTINCT [region]) > 1, 'region', NULL)) AS differing_columns,
       min(uploaded_at) AS first_uploaded_at, max(uploaded_at) AS last_uploaded_at
FROM raw_orders
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING version_count > 1
