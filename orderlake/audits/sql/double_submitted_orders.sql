SELECT *, lag(order_id) OVER in_turn AS previous_order_id,
       (epoch_us(order_date_parsed) - epoch_us(lag(order_date_parsed) OVER in_turn))
           // 1000000 AS gap_seconds
FROM (SELECT DISTINCT order_id, customer_id, store_id, product_id, quantity, order_date_parsed
      FROM curated_orders)
WHERE COLUMNS(*) IS NOT NULL
WINDOW in_turn AS (
    PARTITION BY customer_id, store_id, product_id, quantity ORDER BY order_date_parsed, order_id)
QUALIFY previous_order_id <> order_id
    AND lag(order_date_parsed) OVER in_turn >= order_date_parsed - INTERVAL 300 SECOND
