WITH uploads AS (
    SELECT upload_id, count(*) AS row_count, list_sort(list(DISTINCT record_no)) AS records,
           row_number() OVER (ORDER BY min(uploaded_at), upload_id) AS turn
    FROM ({{numbered_records}})
    GROUP BY upload_id
),
resent AS (
    SELECT upload_id FROM (SELECT upload_id, turn, unnest(records) AS record_no FROM uploads)
    QUALIFY turn > min(turn) OVER (PARTITION BY record_no)
)
SELECT upload_id, row_count, len(records) AS record_count,
       (SELECT count(*) FROM resent r WHERE r.upload_id = u.upload_id) AS resent_count,
       nullif(first_value(upload_id) OVER (PARTITION BY records ORDER BY turn), upload_id) AS same_as
FROM uploads u
