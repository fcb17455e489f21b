SELECT field_name,
       CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
            WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
            ELSE 'string' END AS merged_type,
       count(*) AS present_count,
       count(kind) AS non_null_count,
       count(DISTINCT file_id) AS file_count
FROM ({{json_fields}})
GROUP BY field_name
