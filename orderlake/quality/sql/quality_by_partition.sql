SELECT region, year, month, check_no, severity, checked_count, unexpected_count,
       check_no = 3 OR checked_count - unexpected_count >= mostly * checked_count AS success
FROM (SELECT region, year, month, unnest({{seven_checks}}, recursive := true)
      FROM (SELECT *, count(*) OVER (PARTITION BY region, year, month, order_id) AS copies
            FROM curated_orders)
      GROUP BY region, year, month)
