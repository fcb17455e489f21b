WITH listed AS (
    SELECT * FROM raw_files
    WHERE file_path LIKE '%.json' OR file_path LIKE '%.jsonl'
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY modified_at DESC, upload_id DESC) = 1
),
up_to_date AS (
    SELECT file_path FROM listed SEMI JOIN file_ledger USING (file_path, modified_at, size_bytes)
)
SELECT file_path,
       CASE WHEN file_path IN (FROM up_to_date) THEN 'current'
            WHEN file_path IN (SELECT file_path FROM listed) THEN 'outdated'
            ELSE 'vanished' END AS state,
       count(DISTINCT (modified_at, size_bytes)) AS version_count,
       count(*) - version_count AS repeated_commits,
       max(committed_at) AS last_committed_at
FROM file_ledger
GROUP BY file_path
