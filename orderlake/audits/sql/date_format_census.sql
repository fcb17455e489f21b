WITH styled AS (
    SELECT *, CASE WHEN order_date IS NULL THEN 'missing' WHEN date_parse_failed THEN 'unparsed'
                   WHEN order_date LIKE '%T%' THEN 'iso' WHEN order_date LIKE '%/%' THEN 'day_first'
                   WHEN order_date LIKE '% %' THEN 'spaced' ELSE 'month_first' END AS date_style
    FROM ({{standardized_uploads}})
)
SELECT store_id, date_style, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY store_id) AS store_share,
       count(*) FILTER (date_style IN ('day_first', 'month_first') AND day(order_date_parsed) <= 12
                        AND day(order_date_parsed) <> month) AS ambiguous_count,
       min(uploaded_at) AS first_seen, max(uploaded_at) AS last_seen
FROM styled
GROUP BY store_id, date_style
