WITH shares AS (
    SELECT region, order_month, payment_method, count(*) AS order_count,
           count(*) / sum(count(*)) OVER (PARTITION BY region, order_month) AS order_share
    FROM (SELECT *, date_trunc('month', order_date_parsed)::DATE AS order_month FROM curated_orders)
    WHERE status = 'completed' AND order_date_parsed IS NOT NULL
    GROUP BY region, order_month, payment_method
)
SELECT *, order_share - (
           SELECT sum(if(b.payment_method IS NOT DISTINCT FROM s.payment_method, b.order_share, 0))
           FROM shares b
           WHERE b.region = s.region AND b.order_month = s.order_month - INTERVAL 1 MONTH
       ) AS share_change
FROM shares s
