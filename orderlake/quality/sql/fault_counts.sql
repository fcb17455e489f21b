-- Aggregates: the five fault counts, and the worst severity whose limit they exceed.
count(*) - count(order_id) AS null_keys,
count(*) FILTER (quantity < 1) AS bad_quantities,
count(*) FILTER (unit_price IS NULL OR isnan(unit_price)) AS missing_prices,
count(*) FILTER (NOT regexp_full_match(currency_clean, '[A-Z]{3}')) AS bad_currencies,
count(*) - count(order_date_parsed) AS unparsed_dates,
CASE WHEN null_keys > 0 OR 100 * bad_quantities > count(quantity) THEN 'critical'
     WHEN 10 * greatest(missing_prices, unparsed_dates) > count(*)
       OR 10 * bad_currencies > count(currency_clean) THEN 'warning'
     ELSE 'ok' END AS alert
