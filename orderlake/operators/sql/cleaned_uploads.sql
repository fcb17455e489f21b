-- Each order's first upload, standardized.
SELECT * EXCLUDE (tie_break)
FROM ({{standardized_uploads}})
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY uploaded_at, tie_break) = 1
