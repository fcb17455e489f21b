WITH raw_orders AS (
    SELECT *, NULL AS upload_id, NULL AS uploaded_at FROM ({{scan_raw_jsonl}})
    WHERE order_id IS NOT NULL
)
SELECT * EXCLUDE (upload_id, uploaded_at, tie_break)
FROM ({{standardized_uploads}})
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY date, customer_id, product_id, product_name, quantity, unit_price, currency, order_date,
             store_id, payment_method, status, region) = 1
