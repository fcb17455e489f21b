WITH days AS (
    SELECT region, currency_clean, order_date_parsed::DATE AS order_day, count(*) AS order_count,
           {{revenue}} AS revenue
    FROM curated_orders
    WHERE status = 'completed' AND order_date_parsed IS NOT NULL
    GROUP BY region, currency_clean, order_day
)
SELECT d.region, d.currency_clean, d.order_day, d.order_count, d.revenue,
       sum(e.revenue) FILTER (e.order_day >= d.order_day - 6) AS revenue_7d,
       sum(e.revenue) FILTER (e.order_day >= date_trunc('month', d.order_day)) AS month_to_date,
       coalesce(sum(e.revenue) FILTER (e.order_day = d.order_day - 7), 0) AS revenue_week_before
FROM days d
JOIN days e ON e.region = d.region AND e.currency_clean IS NOT DISTINCT FROM d.currency_clean
           AND e.order_day BETWEEN d.order_day - 31 AND d.order_day
GROUP BY d.region, d.currency_clean, d.order_day, d.order_count, d.revenue
