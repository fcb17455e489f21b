WITH runs AS (
    SELECT *, row_number() OVER by_time AS run_no, lead(timestamp_utc) OVER by_time AS next_run
    FROM quality_reports
    WINDOW by_time AS (PARTITION BY target_path ORDER BY timestamp_utc)
),
failures AS (
    SELECT DISTINCT target_path, entry.expectation_type AS expectation_type,
           entry.column_name AS column_name, timestamp_utc, run_no, next_run
    FROM (SELECT *, unnest(results) AS entry FROM runs)
    WHERE NOT entry.success
)
SELECT target_path, expectation_type, column_name, min(timestamp_utc) AS first_failed,
       max(timestamp_utc) AS last_failed, count(*) AS report_count,
       last(next_run ORDER BY run_no) AS ended_by
FROM (SELECT *, run_no - row_number() OVER (
                 PARTITION BY target_path, expectation_type, column_name ORDER BY run_no) AS streak
      FROM failures)
GROUP BY target_path, expectation_type, column_name, streak
