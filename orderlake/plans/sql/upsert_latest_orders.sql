WITH latest AS (SELECT * EXCLUDE (uploaded_at) FROM ({{latest_uploads}}))
SELECT *, 'kept' AS merge_action FROM curated_orders ANTI JOIN latest USING (order_id)
UNION ALL
SELECT *, 'updated' FROM latest SEMI JOIN curated_orders USING (order_id)
UNION ALL
SELECT *, 'inserted' FROM latest ANTI JOIN curated_orders USING (order_id)
