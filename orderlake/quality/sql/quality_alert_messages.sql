WITH failed AS (
    SELECT target_path, timestamp_utc, place, entry.severity AS severity,
           coalesce(entry.expectation_type, 'None') AS kind, coalesce(entry.column_name, 'None') AS name
    FROM (SELECT *, unnest(results) AS entry, generate_subscripts(results, 1) AS place
          FROM quality_reports)
    WHERE NOT entry.success AND entry.severity IN ('warning', 'critical')
)
SELECT target_path, timestamp_utc,
       count(*) FILTER (severity = 'warning')::INTEGER AS warning_count,
       count(*) FILTER (severity = 'critical')::INTEGER AS critical_count,
       string_agg('  - ' || kind || ' on ''' || name || '''', chr(10) ORDER BY place)
           FILTER (severity = 'warning') AS warning_lines,
       string_agg(kind || '(' || name || ')', ', ' ORDER BY place)
           FILTER (severity = 'critical') AS critical_names
FROM failed
GROUP BY target_path, timestamp_utc
