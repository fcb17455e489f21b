WITH versions AS (
    SELECT upload_id, file_path FROM raw_files
    WHERE (file_path LIKE '%.json' OR file_path LIKE '%.jsonl')
      AND modified_at <= TIMESTAMP '2026-10-01 02:00:00'
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY modified_at DESC, upload_id DESC) = 1
)
SELECT * EXCLUDE (uploaded_at) FROM raw_orders JOIN versions USING (upload_id)
