SELECT * FROM ({{clean_orders}}) c
WHERE NOT EXISTS (SELECT 1 FROM curated_orders s WHERE s.order_id IS NOT DISTINCT FROM c.order_id)
