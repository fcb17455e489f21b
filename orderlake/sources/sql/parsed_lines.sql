SELECT record ->> 'order_id' AS order_id,
       record ->> 'customer_id' AS customer_id,
       record ->> 'product_id' AS product_id,
       record ->> 'product_name' AS product_name,
       CASE WHEN json_type(record, '$.quantity') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(record ->> 'quantity' AS BIGINT) END AS quantity,
       CASE WHEN json_type(record, '$.unit_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN regexp_extract(record, '"unit_price"\s*:\s*([-+.0-9eE]+)', 1)
            ELSE record ->> 'unit_price' END AS unit_price,
       record ->> 'currency' AS currency,
       record ->> 'order_date' AS order_date,
       record ->> 'store_id' AS store_id,
       record ->> 'payment_method' AS payment_method,
       record ->> 'status' AS status,
       region, date, record
FROM ({{json_records}})
