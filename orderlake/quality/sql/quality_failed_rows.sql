WITH findings AS (
    SELECT *, unnest([
        if(order_id IS NULL, 1, NULL),
        if(count(order_id) OVER (PARTITION BY order_id) > 1, 2, NULL),
        if(quantity < 1, 4, NULL),
        if(unit_price IS NULL OR isnan(unit_price), 5, NULL),
        if(NOT regexp_full_match(currency_clean, '[A-Z]{3}'), 6, NULL),
        if(order_date_parsed IS NULL, 7, NULL)]) AS check_no
    FROM curated_orders
)
SELECT check_no, if(check_no <= 4, 'critical', 'warning') AS severity, order_id, region, date, store_id,
       CASE check_no WHEN 4 THEN quantity::VARCHAR WHEN 6 THEN currency WHEN 7 THEN order_date
       END AS evidence
FROM findings
WHERE check_no IS NOT NULL
