WITH records AS (SELECT * FROM ({{json_records}}) WHERE record IS NOT NULL),
found AS (SELECT *, true AS is_present FROM ({{json_fields}})),
declared AS (
    SELECT file_id, line_no, region, date, true AS is_declared,
           unnest(['order_id', 'customer_id', 'product_id', 'product_name', 'quantity', 'unit_price',
                   'currency', 'order_date', 'store_id', 'payment_method', 'status']) AS field_name
    FROM records
),
drifts AS (
    SELECT file_id, region, date, field_name,
           CASE WHEN is_declared IS NULL THEN 'undeclared'
                WHEN is_present IS NULL THEN 'absent'
                WHEN CASE field_name WHEN 'quantity' THEN kind <> 'bigint'
                                     WHEN 'unit_price' THEN kind NOT IN ('bigint', 'double', 'string')
                                     ELSE kind <> 'string' END THEN 'wrong_type' END AS drift
    FROM found FULL JOIN declared USING (file_id, line_no, region, date, field_name)
),
folders AS (SELECT region, date, count(*) AS folder_lines FROM records GROUP BY region, date)
SELECT region, date, field_name, drift, count(*) AS line_count,
       count(DISTINCT file_id) AS file_count, count(*) / folder_lines AS line_share
FROM drifts JOIN folders USING (region, date)
WHERE drift IS NOT NULL
GROUP BY region, date, field_name, drift, folder_lines
