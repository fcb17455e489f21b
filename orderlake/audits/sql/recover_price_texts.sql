WITH styled AS (
    SELECT order_id, upload_id, store_id, unit_price,
           regexp_replace(trim(unit_price, ' '), '^[$€£₹] *', '') AS digits,
           CASE WHEN digits SIMILAR TO '-?\d{1,3},\d{3}' THEN 'ambiguous'
                WHEN digits SIMILAR TO '-?\d+(\.\d+)?' THEN 'currency_symbol'
                WHEN digits SIMILAR TO '-?\d+,\d+' THEN 'decimal_comma'
                WHEN digits SIMILAR TO '-?\d{1,3}(,\d{3})+(\.\d+)?' THEN 'thousands_comma'
                ELSE 'unreadable' END AS price_style
    FROM raw_orders
    WHERE unit_price IS NOT NULL AND {{numeric_price}} IS NULL
)
SELECT * EXCLUDE (digits),
       try_cast(CASE price_style WHEN 'currency_symbol' THEN digits
                                 WHEN 'decimal_comma' THEN replace(digits, ',', '.')
                                 WHEN 'thousands_comma' THEN replace(digits, ',', '')
                END AS DOUBLE) AS recovered_price
FROM styled
