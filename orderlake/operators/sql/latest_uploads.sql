-- Each order's latest upload, standardized.
SELECT * EXCLUDE (tie_break, upload_id)
FROM ({{standardized_uploads}})
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY uploaded_at DESC, tie_break) = 1
