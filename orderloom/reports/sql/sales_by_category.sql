WITH orders AS (
    SELECT *, quantity * CAST(price AS DECIMAL(23, 2)) AS amount
    FROM raw_orders
)
SELECT
    category,
    count(order_id) AS num_orders,
    CAST(sum(amount) AS DECIMAL(33, 2)) AS total_sales,
    CAST(sum(quantity) AS BIGINT) AS total_units
FROM orders
GROUP BY category
ORDER BY total_sales DESC NULLS LAST, category NULLS FIRST
