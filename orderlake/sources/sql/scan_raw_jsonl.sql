SELECT * EXCLUDE (record) FROM ({{parsed_lines}})
