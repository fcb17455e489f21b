SELECT order_id, upload_id, price_text, price AS unit_price, price IS NULL AS price_missing
FROM (SELECT order_id, upload_id, unit_price AS price_text,
             {{numeric_price}} AS price
      FROM raw_orders)
