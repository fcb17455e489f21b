WITH customers AS (
    SELECT customer_id, currency_clean, count(*) AS order_count, {{revenue}} AS revenue,
           min(order_date_parsed) AS first_order_at, max(order_date_parsed) AS last_order_at,
           nullif(max(gap), 0)::INTEGER AS longest_gap_days
    FROM (SELECT *, order_date_parsed::DATE - lag(order_date_parsed::DATE) OVER (
                     PARTITION BY customer_id, currency_clean ORDER BY order_date_parsed) AS gap
          FROM curated_orders
          WHERE status = 'completed' AND customer_id IS NOT NULL AND order_date_parsed IS NOT NULL)
    GROUP BY customer_id, currency_clean
)
SELECT *, (1 + 5 * (rank() OVER (PARTITION BY currency_clean ORDER BY order_count) - 1)
               // count(*) OVER (PARTITION BY currency_clean))::INTEGER AS frequency_quintile
FROM customers
