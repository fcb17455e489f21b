WITH checked AS (SELECT * FROM curated_orders)
SELECT *, bool_and(success OR severity = 'warning') OVER () AS overall_success
FROM ({{check_outcomes}})
