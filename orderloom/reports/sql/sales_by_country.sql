WITH orders AS (
    SELECT *, quantity * CAST(price AS DECIMAL(23, 2)) AS amount
    FROM raw_orders
)
SELECT
    country,
    count(order_id) AS num_orders,
    CAST(sum(amount) AS DECIMAL(33, 2)) AS total_sales,
    CAST(sum(amount) AS DOUBLE) / nullif(count(amount), 0) AS avg_order_value
FROM orders
GROUP BY country
ORDER BY total_sales DESC NULLS LAST, country NULLS FIRST
