SELECT * EXCLUDE (upload_id, uploaded_at) FROM raw_orders
