WITH batch AS (SELECT *, concat(region, '/', year, '/', month) AS folder FROM ({{clean_orders}})),
published AS (SELECT *, concat(region, '/', year, '/', month) AS folder FROM curated_orders),
lost AS (SELECT * FROM published ANTI JOIN batch USING (order_id)),
untouched AS (SELECT * FROM published ANTI JOIN batch USING (folder)),
duplicated AS (SELECT * FROM batch SEMI JOIN untouched USING (order_id)),
counted AS (
    SELECT region, year, month, count(*) AS batch_rows,
           (SELECT count(*) FROM published x WHERE x.folder = b.folder) AS stored_rows,
           (SELECT count(*) FROM lost x WHERE x.folder = b.folder) AS lost_rows,
           (SELECT count(*) FROM duplicated x WHERE x.folder = b.folder) AS duplicated_rows
    FROM batch b
    GROUP BY region, year, month, folder
)
SELECT *, lost_rows = 0 AND duplicated_rows = 0 AS is_safe FROM counted
