WITH active AS (
    SELECT DISTINCT customer_id, date_trunc('month', order_date_parsed)::DATE AS active_month
    FROM curated_orders
    WHERE status = 'completed' AND customer_id IS NOT NULL AND order_date_parsed IS NOT NULL
),
cohorts AS (
    SELECT customer_id, min(active_month) AS cohort_month,
           count(*) OVER (PARTITION BY min(active_month)) AS cohort_size
    FROM active
    GROUP BY customer_id
)
SELECT cohort_month, date_diff('month', cohort_month, active_month)::INTEGER AS months_since,
       count(*) AS active_customers, cohort_size, count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size
