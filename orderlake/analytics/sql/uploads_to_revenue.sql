SELECT region, year, month, currency_clean, count(*) AS order_count,
       coalesce(sum(quantity), 0)::BIGINT AS units, {{revenue}} AS revenue,
       count(*) FILTER (line_total IS NULL OR NOT isfinite(line_total)) AS unpriced_count
FROM ({{clean_orders}})
WHERE status = 'completed' AND order_date_parsed IS NOT NULL
GROUP BY region, year, month, currency_clean
