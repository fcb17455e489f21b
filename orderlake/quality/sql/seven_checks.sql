-- Aggregate: the seven checks as a list, over rows that carry the copies of their order_id.
[
    (1, 'not_null', 'order_id', 'critical', 1, count(*), count(*) - count(order_id)),
    (2, 'unique', 'order_id', 'critical', 1, count(order_id), count(order_id) FILTER (copies > 1)),
    (3, 'row_count', NULL, 'critical', 1, NULL, NULL),
    (4, 'between', 'quantity', 'critical', 0.99, count(quantity), count(*) FILTER (quantity < 1)),
    (5, 'not_null', 'unit_price', 'warning', 0.9, count(*),
        count(*) FILTER (unit_price IS NULL OR isnan(unit_price))),
    (6, 'regex', 'currency_clean', 'warning', 0.9, count(currency_clean),
        count(*) FILTER (NOT regexp_full_match(currency_clean, '[A-Z]{3}'))),
    (7, 'not_null', 'order_date_parsed', 'warning', 0.9, count(*), count(*) - count(order_date_parsed))
]::STRUCT(check_no INTEGER, expectation_type VARCHAR, column_name VARCHAR, severity VARCHAR,
          mostly DECIMAL(3, 2), checked_count BIGINT, unexpected_count BIGINT)[]
