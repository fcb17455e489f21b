SELECT order_id, upload_id, currency, currency_clean, currency_invalid
FROM ({{standardized_uploads}})
