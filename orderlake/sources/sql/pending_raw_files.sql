WITH versions AS (
    SELECT * FROM raw_files
    WHERE file_path LIKE '%.json' OR file_path LIKE '%.jsonl'
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY modified_at DESC, upload_id DESC) = 1
)
SELECT upload_id, file_path, modified_at,
       if(file_path IN (SELECT file_path FROM file_ledger), 'changed', 'new') AS reason,
       (SELECT count(*) FROM raw_orders r WHERE r.upload_id = v.upload_id) AS record_count
FROM versions v ANTI JOIN file_ledger USING (file_path, modified_at, size_bytes)
