WITH tried AS (
    SELECT *, CASE WHEN order_date_parsed IS NULL THEN
        CASE regexp_replace(order_date, '[0-9]', '9', 'g')
            WHEN '9999-99-99' THEN try_strptime(order_date, '%Y-%m-%d')
            WHEN '9999-99-99T99:99:99Z' THEN try_strptime(order_date, '%Y-%m-%dT%H:%M:%SZ')
            WHEN '99.99.9999 99:99' THEN try_strptime(order_date, '%d.%m.%Y %H:%M')
            WHEN '9999-99-99 99:99:99.999' THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S.%g')
        END END AS found
    FROM curated_orders
)
SELECT * EXCLUDE (found) REPLACE (
           coalesce(found, order_date_parsed) AS order_date_parsed,
           date_parse_failed AND found IS NULL AS date_parse_failed,
           coalesce(year(found), year)::INTEGER AS year,
           coalesce(month(found), month)::INTEGER AS month),
       found IS NOT NULL AS repaired
FROM tried
