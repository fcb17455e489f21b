WITH RECURSIVE sightings AS (
    SELECT DISTINCT upload_id, record_no FROM ({{numbered_records}}) WHERE order_id IS NOT NULL
),
links AS (
    SELECT DISTINCT x.upload_id AS a, y.upload_id AS b FROM sightings x JOIN sightings y USING (record_no)
),
reach(upload_id, other) AS (
    SELECT DISTINCT upload_id, upload_id FROM raw_orders
    UNION
    SELECT upload_id, b FROM reach JOIN links ON a = other
),
members AS (SELECT upload_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY upload_id)
SELECT upload_id, group_id, group_size,
       min(min(uploaded_at)) OVER (PARTITION BY group_id) AS group_started_at
FROM members JOIN raw_orders USING (upload_id)
GROUP BY upload_id, group_id, group_size
