WITH points AS (
    SELECT target_path, entry.expectation_type AS expectation_type, entry.column_name AS column_name,
           try_strptime(timestamp_utc, '%Y%m%dT%H%M%SZ') AS run_at,
           entry.result.unexpected_percent AS share
    FROM (SELECT *, unnest(results) AS entry FROM quality_reports)
    WHERE regexp_full_match(timestamp_utc, '[0-9]{8}T[0-9]{6}Z')
)
SELECT target_path, expectation_type, column_name, count(*) AS point_count,
       avg(share) AS mean_percent, max(share) AS max_percent, max(run_at) AS latest_at,
       first(share ORDER BY run_at DESC, share DESC) AS latest_percent,
       CASE WHEN count(DISTINCT run_at) = 1 THEN NULL WHEN count(DISTINCT share) = 1 THEN 0
            ELSE regr_slope(share, epoch(run_at)) * 86400 END AS slope_per_day
FROM points
WHERE run_at IS NOT NULL AND isfinite(share)
GROUP BY target_path, expectation_type, column_name
