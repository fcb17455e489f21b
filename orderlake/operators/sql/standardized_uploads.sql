-- Every raw row with the curated columns. tie_break orders rows by their raw values.
WITH typed AS (
    SELECT * REPLACE ({{numeric_price}} AS unit_price),
           {{order_time}} AS order_date_parsed,
           CASE WHEN replace(currency, ' ', '') <> ''
                THEN upper(regexp_replace(currency, '[^A-Za-z]', '', 'g')) END AS currency_clean
    FROM (
        SELECT *, row_number() OVER (
                   ORDER BY order_id, customer_id, product_id, product_name, quantity, unit_price,
                            currency, order_date, store_id, payment_method, status, region, date,
                            upload_id) AS tie_break
        FROM raw_orders)
)
SELECT order_id, customer_id, product_id, product_name, quantity, unit_price, currency, order_date,
       store_id, payment_method, status, region, date,
       order_date_parsed, order_date_parsed IS NULL AS date_parse_failed,
       currency_clean, currency_clean IS NULL AS currency_invalid,
       unit_price IS NULL AS price_missing, unit_price * quantity AS line_total,
       year(order_date_parsed)::INTEGER AS year, month(order_date_parsed)::INTEGER AS month,
       upload_id, uploaded_at, tie_break
FROM typed
