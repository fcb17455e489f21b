SELECT order_id, upload_id, date, region, year, month FROM ({{standardized_uploads}})
