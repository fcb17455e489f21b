WITH calendar AS (
    SELECT unnest(generate_series(min(uploaded_at)::DATE, max(uploaded_at)::DATE,
                                  INTERVAL 1 DAY))::DATE AS day
    FROM raw_orders
),
silent AS (
    SELECT store_id, region, day,
           day - row_number() OVER (PARTITION BY store_id ORDER BY day)::INTEGER AS spell
    FROM (SELECT store_id, region, unnest((SELECT list(day) FROM calendar)) AS day FROM stores) s
    WHERE NOT EXISTS (
        SELECT 1 FROM raw_orders r WHERE r.store_id = s.store_id AND r.uploaded_at::DATE = s.day)
)
SELECT store_id, region, min(day) AS gap_start, max(day) AS gap_end, count(*)::INTEGER AS gap_days,
       max(day) = (SELECT max(day) FROM calendar) AS ongoing
FROM silent
GROUP BY store_id, region, spell
