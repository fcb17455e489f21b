-- The seven checks over the rows of a table named checked.
SELECT check_no, expectation_type, column_name, severity, row_count, checked_count, unexpected_count,
       if(check_no = 3, row_count >= 1,
          checked_count - unexpected_count >= mostly * checked_count) AS success
FROM (SELECT count(*) AS row_count, unnest({{seven_checks}}, recursive := true)
      FROM (SELECT *, count(*) OVER (PARTITION BY order_id) AS copies FROM checked))
