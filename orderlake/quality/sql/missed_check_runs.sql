WITH run_days AS (
    SELECT DISTINCT target_path, try_strptime(timestamp_utc, '%Y%m%dT%H%M%SZ')::DATE AS run_day
    FROM quality_reports
    WHERE regexp_full_match(timestamp_utc, '[0-9]{8}T[0-9]{6}Z') AND run_day IS NOT NULL
),
spans AS (
    SELECT *, lead(run_day) OVER (PARTITION BY target_path ORDER BY run_day) AS next_day,
           max(run_day) OVER () AS last_day
    FROM run_days
)
SELECT target_path, run_day + 1 AS gap_start, coalesce(next_day - 1, last_day) AS gap_end,
       (gap_end - run_day)::INTEGER AS gap_days, next_day IS NULL AS ongoing
FROM spans
WHERE gap_days > 0
