-- Expression: the time that order_date spells exactly in one of the four standard formats.
CASE regexp_replace(order_date, '[0-9]', '9', 'g')
    WHEN '9999-99-99T99:99:99' THEN try_strptime(order_date, '%Y-%m-%dT%H:%M:%S')
    WHEN '9999-99-99 99:99:99' THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S')
    WHEN '99/99/9999 99:99' THEN try_strptime(order_date, '%d/%m/%Y %H:%M')
    WHEN '99-99-9999' THEN try_strptime(order_date, '%m-%d-%Y')
END
