SELECT region, date_trunc('hour', uploaded_at) AS hour_start, count(*) AS row_count, {{fault_counts}}
FROM ({{standardized_uploads}})
GROUP BY region, hour_start
