WITH cells AS (
    SELECT column_name, value, count(value) OVER (PARTITION BY column_name, value) AS copies
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ({{raw_records}}))
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(copies) AS row_count, count(copies) - count(value) AS null_count,
       count(*) FILTER (replace(value, ' ', '') = '') AS blank_count,
       count(DISTINCT value) AS distinct_count,
       min(length(value))::INTEGER AS min_length, max(length(value))::INTEGER AS max_length,
       first(value ORDER BY copies DESC, value) AS top_value, coalesce(max(copies), 0) AS top_count
FROM (DESCRIBE {{raw_records}}) LEFT JOIN cells USING (column_name)
GROUP BY column_name
