SELECT region, currency, count(*) AS row_count, currency_clean, currency_invalid,
       coalesce(length(currency_clean) = 3, false) AS well_formed,
       EXISTS (SELECT 1 FROM stores s
               WHERE s.region = u.region AND s.currency = u.currency_clean) AS home_currency
FROM ({{standardized_uploads}}) u
GROUP BY region, currency, currency_clean, currency_invalid
