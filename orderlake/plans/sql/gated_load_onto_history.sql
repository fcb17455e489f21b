WITH staged AS ({{unseen_orders}}),
checked AS (SELECT * FROM curated_orders UNION ALL SELECT * FROM staged)
SELECT *, bool_and(success OR severity = 'warning') OVER () AS overall_success,
       (SELECT count(*) FROM staged) AS staged_rows,
       if(overall_success, row_count, (SELECT count(*) FROM curated_orders)) AS published_rows
FROM ({{check_outcomes}})
