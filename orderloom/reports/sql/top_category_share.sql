SELECT category, count(*) AS num_orders, count(*) / (SELECT count(*) FROM raw_orders) AS order_share
FROM raw_orders
GROUP BY category
ORDER BY num_orders DESC, category NULLS FIRST
LIMIT 1
