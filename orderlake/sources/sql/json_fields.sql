-- One row per complete record and top-level field, with the kind of its value.
SELECT file_id, line_no, region, date, field_name,
       CASE json_type(record, '$."' || field_name || '"')
           WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
           WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'struct'
           WHEN 'UBIGINT' THEN if(try_cast(record ->> field_name AS BIGINT) IS NULL, 'double', 'bigint')
       END AS kind
FROM (SELECT *, unnest(json_keys(record)) AS field_name FROM ({{json_records}}))
