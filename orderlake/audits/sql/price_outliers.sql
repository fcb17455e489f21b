WITH priced AS (SELECT * FROM curated_orders WHERE isfinite(unit_price)),
markets AS (
    SELECT region, product_id, currency_clean, count(*) AS group_rows,
           list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
    FROM priced
    GROUP BY region, product_id, currency_clean
)
SELECT order_id, region, product_id, currency_clean, unit_price, median_price, group_rows,
       CASE WHEN unit_price <= 0 THEN 'not_positive'
            WHEN group_rows < 5 OR median_price <= 0 THEN NULL
            WHEN unit_price > 4 * median_price THEN 'high'
            WHEN unit_price < median_price / 4 THEN 'low' END AS reason
FROM priced JOIN markets USING (region, product_id, currency_clean)
WHERE reason IS NOT NULL
