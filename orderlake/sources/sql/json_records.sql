-- Non-blank lines; record is null unless the line is a complete JSON object.
SELECT *, CASE WHEN regexp_matches(line_text, '^\s*\{') AND json_valid(line_text)
               THEN line_text END AS record
FROM raw_lines
WHERE regexp_matches(line_text, '\S')
