SELECT region, date, count(*) AS record_count, count(order_id) AS keyed_count,
       count(DISTINCT order_id) AS order_count
FROM ({{scan_raw_jsonl}})
GROUP BY region, date
