WITH tried AS (
    SELECT *, regexp_replace(order_date, '[0-9]', '9', 'g') AS shape, [
        CASE WHEN shape = '9999-99-99T99:99:99' THEN try_strptime(order_date, '%Y-%m-%dT%H:%M:%S') END,
        CASE WHEN shape = '9999-99-99 99:99:99' THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END,
        CASE WHEN shape = '99/99/9999 99:99' THEN try_strptime(order_date, '%m/%d/%Y %H:%M') END,
        CASE WHEN shape = '99/99/9999 99:99' THEN try_strptime(order_date, '%d/%m/%Y %H:%M') END,
        CASE WHEN shape = '99-99-9999' THEN try_strptime(order_date, '%m-%d-%Y') END,
        CASE WHEN shape = '9999-99-99' THEN try_strptime(order_date, '%Y-%m-%d') END
    ] AS times, list_any_value(times) AS first_time
    FROM raw_orders
)
SELECT order_id, upload_id, order_date,
       CASE WHEN first_time IS NOT NULL THEN list_position(times, first_time) END AS format_no,
       first_time AS order_date_parsed, first_time IS NULL AS date_parse_failed
FROM tried
