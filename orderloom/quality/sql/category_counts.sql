SELECT category, count(*) AS count
FROM raw_orders
GROUP BY category
ORDER BY count DESC, category NULLS FIRST
