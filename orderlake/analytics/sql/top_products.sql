WITH sold AS (
    SELECT region, year, month, product_id, coalesce(sum(quantity), 0)::BIGINT AS units,
           count(*) AS order_count
    FROM curated_orders
    WHERE status = 'completed' AND product_id IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
    GROUP BY region, year, month, product_id
)
SELECT region, year, month,
       row_number() OVER (PARTITION BY region, year, month
                          ORDER BY units DESC, product_id)::INTEGER AS product_rank,
       product_id, product_name, units, order_count
FROM sold LEFT JOIN products USING (product_id)
QUALIFY product_rank <= 10
