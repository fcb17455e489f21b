SELECT * EXCLUDE (upload_id, uploaded_at),
       if(uploaded_at < TIMESTAMP '2026-10-01', 1, 2) AS run_no
FROM raw_orders
