SELECT region, order_date_parsed::DATE AS order_day, currency_clean, count(*) AS order_count,
       {{revenue}} AS revenue
FROM ({{latest_uploads}})
WHERE status = 'completed' AND order_date_parsed IS NOT NULL
GROUP BY region, order_day, currency_clean
