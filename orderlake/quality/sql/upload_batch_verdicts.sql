SELECT * EXCLUDE (alert),
       CASE alert WHEN 'critical' THEN 'reject' WHEN 'warning' THEN 'warn' ELSE 'pass' END AS verdict
FROM (
    SELECT region, date, count(*) AS order_count, {{fault_counts}}
    FROM (SELECT * FROM ({{standardized_uploads}})
          QUALIFY row_number() OVER (
              PARTITION BY region, date, order_id ORDER BY uploaded_at, tie_break) = 1)
    GROUP BY region, date)
