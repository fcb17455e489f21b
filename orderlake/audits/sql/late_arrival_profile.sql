WITH lags AS (
    SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN try_strptime(date, '%Y-%m-%d')::DATE END AS upload_day,
           upload_day - order_date_parsed::DATE AS lag_days
    FROM curated_orders
)
SELECT region,
       CASE WHEN lag_days < 0 THEN 'ahead' WHEN lag_days = 0 THEN 'same_day'
            WHEN lag_days = 1 THEN 'next_day' WHEN lag_days <= 7 THEN 'week'
            WHEN lag_days <= 31 THEN 'month' WHEN lag_days > 31 THEN 'older'
            ELSE 'unknown' END AS lag_band,
       count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY region) AS region_share,
       max(lag_days)::INTEGER AS max_lag_days,
       count(*) FILTER (order_date_parsed < date_trunc('month', upload_day)) AS earlier_month_count
FROM lags
GROUP BY region, lag_band
