SELECT * FROM curated_orders
WHERE region IN ('EU', 'UK') AND (year = 2025 AND month >= 11 OR year = 2026 AND month <= 2)
