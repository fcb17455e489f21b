WITH donors AS (
    SELECT region, product_id, currency_clean, order_date_parsed AS price_as_of,
           min(unit_price) AS filled_price
    FROM curated_orders
    WHERE isfinite(unit_price) AND unit_price > 0 AND order_date_parsed IS NOT NULL
    GROUP BY region, product_id, currency_clean, order_date_parsed
)
SELECT o.order_id, o.region, o.product_id, o.currency_clean, o.order_date_parsed, filled_price,
       price_as_of, filled_price * quantity AS filled_total
FROM (SELECT * FROM curated_orders WHERE unit_price IS NULL OR isnan(unit_price)) o
ASOF LEFT JOIN donors d
  ON d.region = o.region AND d.product_id = o.product_id AND d.currency_clean = o.currency_clean
 AND o.order_date_parsed >= d.price_as_of
