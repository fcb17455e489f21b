-- Every window of 200 bytes is spelled out, at two hex digits a byte.
WITH texts AS (
    SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits, strlen(coalesce(text, '')) AS n_bytes
    FROM documents
), stretches AS (
    SELECT doc_id, first, least(n_bytes - 199 - first, 500) AS n_windows,
           substr(digits, 2 * first + 1, 2 * (500 + 199)) AS digits
    FROM (SELECT *, unnest(range(0, n_bytes - 199, 500)) AS first FROM texts)
), repeated AS (
    SELECT doc_id, first + shift AS start
    FROM (SELECT *, unnest(range(n_windows)) AS shift FROM stretches)
    QUALIFY count(*) OVER (PARTITION BY md5_number(substr(digits, 2 * shift + 1, 400))) > 1
), bounded AS (
    SELECT doc_id, start, true AS is_window FROM repeated
    UNION ALL
    SELECT doc_id, n_bytes, false FROM texts
), gaps AS (
    SELECT *, lag(start + 200) OVER (PARTITION BY doc_id ORDER BY start) AS covered_to FROM bounded
), kept AS (
    SELECT doc_id, n_bytes, count(*) FILTER (is_window) AS n_spans,
           string_agg(substr(digits, 2 * coalesce(covered_to, 0) + 1,
                             2 * (start - coalesce(covered_to, 0))), '' ORDER BY start) AS digits
    FROM gaps JOIN texts USING (doc_id)
    WHERE covered_to IS NULL OR covered_to < start
    GROUP BY ALL
)
SELECT doc_id, n_bytes, n_bytes - length(digits) // 2 AS n_removed, n_spans,
       sha256(unhex(digits)) AS kept_sha256
FROM kept
