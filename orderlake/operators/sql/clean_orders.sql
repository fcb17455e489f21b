SELECT * EXCLUDE (upload_id, uploaded_at) FROM ({{cleaned_uploads}})
