-- Each line travels through cleaning in the place of its upload id.
WITH raw_orders AS (
    SELECT * EXCLUDE (record), record AS upload_id, NULL AS uploaded_at FROM ({{parsed_lines}})
    WHERE order_id IS NOT NULL
), kept AS (
    SELECT * EXCLUDE (upload_id, uploaded_at, tie_break), upload_id AS record
    FROM ({{standardized_uploads}})
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY date, customer_id, product_id, product_name, quantity, unit_price, currency,
                 order_date, store_id, payment_method, status, region, upload_id) = 1
)
SELECT * EXCLUDE (record),
       coalesce(array_to_string(list_sort([
           name FOR name IN json_keys(record)
           IF json_type(record, '$."' || name || '"') <> 'NULL'
              AND name NOT IN ('order_id', 'customer_id', 'product_id', 'product_name', 'quantity',
                               'unit_price', 'currency', 'order_date', 'store_id', 'payment_method',
                               'status')]), ','), '') AS extra_fields,
       record ->> 'coupon_code' AS coupon_code,
       record ->> 'loyalty_points' AS loyalty_points,
       try_cast(record ->> 'tax_rate' AS DOUBLE) AS tax_rate,
       try_cast(record ->> 'gift_wrap' AS BOOLEAN) AS gift_wrap,
       from_json(record -> 'tags', '["VARCHAR"]') AS tags,
       record ->> '$.shipping.mode' AS shipping_mode,
       try_cast(record ->> '$.shipping.days' AS BIGINT) AS shipping_days
FROM kept
