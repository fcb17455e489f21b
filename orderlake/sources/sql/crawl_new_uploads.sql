WITH runs(run_no, before_day) AS (VALUES (1, '2026-09-19'), (2, '2026-09-29'), (3, NULL)),
census AS (
    SELECT run_no, field_name,
           CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
                WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
                ELSE 'string' END AS merged_type,
           count(kind) AS non_null_count
    FROM ({{json_fields}}) JOIN runs ON coalesce(date < before_day, true)
    GROUP BY run_no, field_name
)
SELECT run_no, field_name, merged_type,
       lag(merged_type) OVER (PARTITION BY field_name ORDER BY run_no) AS previous_type,
       CASE WHEN previous_type IS NULL THEN 'added'
            WHEN previous_type <> merged_type THEN 'retyped'
            ELSE 'unchanged' END AS change,
       non_null_count
FROM census
