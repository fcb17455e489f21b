SELECT order_id, upload_id, unit_price, quantity, line_total FROM ({{standardized_uploads}})
