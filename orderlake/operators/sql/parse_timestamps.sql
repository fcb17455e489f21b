SELECT order_id, upload_id, order_date, order_date_parsed, date_parse_failed
FROM ({{standardized_uploads}})
