SELECT
    CASE WHEN quantity >= 10 THEN 'Large' WHEN quantity >= 5 THEN 'Medium' ELSE 'Small' END
        AS order_size,
    count(*) AS count
FROM raw_orders
GROUP BY order_size
ORDER BY order_size
