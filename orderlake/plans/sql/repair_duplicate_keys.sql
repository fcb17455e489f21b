SELECT * FROM curated_orders
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY date, customer_id, product_id, product_name, quantity, unit_price, currency, order_date,
             store_id, payment_method, status, region, order_date_parsed, date_parse_failed,
             currency_clean, currency_invalid, price_missing, line_total, year, month) = 1
