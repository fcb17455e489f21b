CASE WHEN regexp_full_match(unit_price, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)\s*')
     THEN try_cast(unit_price AS DOUBLE) END
