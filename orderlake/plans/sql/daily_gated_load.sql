-- What a run would publish is the first upload of every order seen so far, whether or not earlier
-- runs were accepted. The table therefore ends as the last accepted run saw it.
WITH orders AS ({{cleaned_uploads}}),
runs(run_at) AS (VALUES (TIMESTAMP '2026-09-26'), (TIMESTAMP '2026-10-10'), (TIMESTAMP 'infinity')),
accepted AS (
    SELECT run_at FROM runs JOIN orders ON uploaded_at < run_at
    GROUP BY run_at
    HAVING count(order_id) = count(*) AND 100 * count(*) FILTER (quantity < 1) <= count(quantity)
)
SELECT * EXCLUDE (upload_id, uploaded_at) FROM orders
WHERE uploaded_at < (SELECT max(run_at) FROM accepted)
