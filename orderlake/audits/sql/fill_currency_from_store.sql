SELECT order_id, store_id, currency_clean,
       if(is_known, currency_clean, s.currency) AS currency_final,
       CASE WHEN is_known THEN 'order' WHEN s.currency IS NULL THEN 'none' ELSE 'store'
       END AS currency_source,
       s.currency IS NOT NULL AND currency_final <> s.currency AS differs_from_store
FROM (SELECT *, currency_clean IN (SELECT currency FROM stores) AS is_known FROM curated_orders)
LEFT JOIN stores s USING (store_id)
