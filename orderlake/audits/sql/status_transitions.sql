WITH versions AS ({{order_status_history}})
SELECT earlier.status AS from_status, later.status AS to_status, count(*) AS change_count,
       avg(epoch(earlier.valid_to - earlier.valid_from) / 3600) AS mean_hours,
       max(epoch(earlier.valid_to - earlier.valid_from) / 3600) AS max_hours
FROM versions earlier
JOIN versions later
    ON later.order_id = earlier.order_id AND later.version_no = earlier.version_no + 1
GROUP BY ALL
