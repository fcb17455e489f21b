WITH offences(column_name, bad_value, store_id) AS (
    (SELECT 'order_id', order_id, store_id FROM curated_orders
     QUALIFY count(order_id) OVER (PARTITION BY order_id) > 1)
    UNION ALL
    SELECT 'quantity', quantity::VARCHAR, store_id FROM curated_orders WHERE quantity < 1
    UNION ALL
    SELECT 'currency_clean', currency_clean, store_id FROM curated_orders
    WHERE NOT regexp_full_match(currency_clean, '[A-Z]{3}')
    UNION ALL
    SELECT 'order_date', order_date, store_id FROM curated_orders WHERE order_date_parsed IS NULL
)
SELECT column_name,
       row_number() OVER (PARTITION BY column_name
                          ORDER BY count(*) DESC, bad_value NULLS LAST)::INTEGER AS value_rank,
       bad_value, count(*) AS row_count, count(DISTINCT store_id) AS store_count
FROM offences
GROUP BY column_name, bad_value
QUALIFY value_rank <= 20
