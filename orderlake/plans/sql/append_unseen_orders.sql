SELECT *, false AS inserted FROM curated_orders
UNION ALL
SELECT *, true FROM ({{unseen_orders}})
