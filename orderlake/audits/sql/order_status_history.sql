WITH observations AS (
    SELECT order_id, uploaded_at, min(status) AS seen,
           min(status) IS DISTINCT FROM
               lag(min(status)) OVER (PARTITION BY order_id ORDER BY uploaded_at) AS changed
    FROM raw_orders
    WHERE order_id IS NOT NULL AND status IS NOT NULL
    GROUP BY order_id, uploaded_at
),
versions AS (
    SELECT order_id, version_no, seen AS status, min(uploaded_at) AS valid_from,
           lead(min(uploaded_at)) OVER (PARTITION BY order_id ORDER BY version_no) AS valid_to,
           count(*) AS observation_count
    FROM (SELECT *, sum(changed::INTEGER) OVER (
                     PARTITION BY order_id ORDER BY uploaded_at)::BIGINT AS version_no
          FROM observations)
    GROUP BY order_id, version_no, seen
)
SELECT order_id, version_no, status, valid_from, valid_to, valid_to IS NULL AS is_current,
       observation_count
FROM versions
