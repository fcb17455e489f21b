-- Values are compared as text; adding 0 keeps -0.0 from differing from 0.0 there.
WITH cells AS (
    SELECT column_name, value, count(*) AS copies
    FROM (SELECT COLUMNS(*)::VARCHAR
          FROM (SELECT * REPLACE (if(isnan(unit_price), NULL, unit_price + 0) AS unit_price,
                                  if(isnan(line_total), NULL, line_total + 0) AS line_total)
                FROM curated_orders))
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name, value
),
applicable AS (
    SELECT r.* FROM quality_rules r JOIN (DESCRIBE curated_orders) c USING (column_name)
    WHERE kind IN ('not_null', 'unique')
       OR kind = 'between' AND column_type IN ('INTEGER', 'BIGINT', 'DOUBLE')
       OR kind = 'regex' AND column_type = 'VARCHAR' AND try(regexp_matches('', regex_text)) IS NOT NULL
),
counted AS (
    SELECT rule_id,
           coalesce(sum(copies) FILTER (kind = 'not_null' OR value IS NOT NULL), 0)::BIGINT AS checked,
           coalesce(sum(copies) FILTER (CASE kind
               WHEN 'not_null' THEN value IS NULL
               WHEN 'unique' THEN value IS NOT NULL AND copies > 1
               WHEN 'between' THEN try_cast(value AS DOUBLE) < min_value
                                OR try_cast(value AS DOUBLE) > max_value
               ELSE NOT regexp_matches(value, regex_text) END), 0)::BIGINT AS unexpected
    FROM applicable LEFT JOIN cells USING (column_name)
    GROUP BY rule_id
)
SELECT rule_id, severity,
       if(kind = 'row_count', all_rows, checked) AS checked_count,
       unexpected AS unexpected_count,
       CASE WHEN kind = 'row_count'
            THEN coalesce(all_rows >= min_value, true) AND coalesce(all_rows <= max_value, true)
            ELSE coalesce(checked = 0 OR (checked - unexpected) / checked >= coalesce(mostly, 1), false)
       END AS success
FROM (SELECT *, (SELECT count(*) FROM curated_orders) AS all_rows FROM quality_rules)
LEFT JOIN counted USING (rule_id)
