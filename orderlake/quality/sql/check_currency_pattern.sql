WITH checked AS (SELECT * FROM curated_orders)
SELECT * EXCLUDE (check_no) FROM ({{check_outcomes}}) WHERE check_no = 6
