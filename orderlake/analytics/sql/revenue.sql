-- Aggregate: the sum of the finite line totals.
coalesce(sum(line_total) FILTER (WHERE isfinite(line_total)), 0)
