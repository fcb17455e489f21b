WITH tested AS (
    SELECT *, CASE WHEN order_id IS NULL THEN 'null_key' WHEN quantity < 1 THEN 'bad_quantity'
                   ELSE 'published' END AS outcome
    FROM ({{standardized_uploads}})
)
SELECT order_id, upload_id, region, date, quantity, outcome
FROM tested
QUALIFY outcome <> 'published'
     OR row_number() OVER (PARTITION BY order_id, outcome ORDER BY uploaded_at, tie_break) = 1
