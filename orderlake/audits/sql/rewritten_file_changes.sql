WITH rewrites AS (
    SELECT upload_id, file_path, modified_at,
           lag(upload_id) OVER (PARTITION BY file_path ORDER BY modified_at, upload_id)
               AS previous_upload_id
    FROM raw_files
    QUALIFY previous_upload_id IS NOT NULL
),
contents AS (
    SELECT upload_id, order_id, list_sort(list(DISTINCT record_no)) AS records
    FROM ({{numbered_records}})
    WHERE order_id IS NOT NULL
    GROUP BY ALL
),
compared AS (
    FROM (SELECT r.upload_id, order_id, records AS earlier
          FROM rewrites r JOIN contents c ON c.upload_id = r.previous_upload_id)
    FULL JOIN (SELECT upload_id, order_id, records AS later FROM contents)
        USING (upload_id, order_id)
)
SELECT upload_id, file_path, modified_at, previous_upload_id,
       count(later) FILTER (earlier IS NULL) AS added_orders,
       count(earlier) FILTER (later IS NULL) AS dropped_orders,
       count(*) FILTER (earlier <> later) AS changed_orders,
       count(*) FILTER (earlier = later) AS kept_orders
FROM rewrites LEFT JOIN compared USING (upload_id)
GROUP BY ALL
