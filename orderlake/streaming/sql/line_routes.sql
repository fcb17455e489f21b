WITH routed AS (
    SELECT *, CASE
        WHEN record IS NULL THEN 'malformed'
        WHEN json_type(record, '$.order_id') IS DISTINCT FROM 'VARCHAR' THEN 'no_key'
        WHEN (record ->> 'quantity') IS NULL THEN 'accepted'
        WHEN json_type(record, '$.quantity') IN ('BIGINT', 'UBIGINT')
             AND try_cast(record ->> 'quantity' AS BIGINT) IS NOT NULL THEN 'accepted'
        ELSE 'bad_type' END AS route
    FROM ({{json_records}})
)
SELECT file_id, line_no, region, date, route,
       CASE WHEN route IN ('bad_type', 'accepted') THEN record ->> 'order_id' END AS order_id
FROM routed
