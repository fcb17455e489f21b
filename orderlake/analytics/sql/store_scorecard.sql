SELECT store_id, year, month, count(*) AS order_count,
       count(*) FILTER (status = 'completed') AS completed_count,
       count(*) FILTER (status = 'cancelled') AS cancelled_count,
       count(*) FILTER (status = 'refunded') AS refunded_count,
       count(*) FILTER (status = 'pending') AS pending_count,
       count(*) FILTER (status IS NULL
                        OR status NOT IN ('completed', 'cancelled', 'refunded', 'pending')) AS other_count,
       refunded_count / nullif(completed_count + refunded_count, 0) AS refund_rate,
       avg((date_parse_failed OR currency_invalid OR price_missing)::INTEGER) AS flagged_share
FROM curated_orders
GROUP BY store_id, year, month
