WITH pending AS (
    SELECT order_id, region, uploaded_at AS pending_since, uploaded_at + INTERVAL 72 HOUR AS deadline
    FROM raw_orders
    WHERE order_id IS NOT NULL AND status = 'pending'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY uploaded_at, region) = 1
)
SELECT * FROM pending p
WHERE deadline < (SELECT max(uploaded_at) FROM raw_orders)
  AND NOT EXISTS (
      SELECT 1 FROM raw_orders r
      WHERE r.order_id = p.order_id AND r.uploaded_at <= p.deadline
        AND r.status IN ('completed', 'cancelled', 'refunded'))
