WITH checked AS ({{clean_orders}})
{{check_outcomes}}
