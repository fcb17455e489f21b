-- Raw rows with a number that is equal exactly where all eleven order fields are.
SELECT *, dense_rank() OVER (
           ORDER BY order_id, customer_id, product_id, product_name, quantity, unit_price, currency,
                    order_date, store_id, payment_method, status) AS record_no
FROM raw_orders
