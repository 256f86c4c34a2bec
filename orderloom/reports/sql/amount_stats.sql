WITH orders AS (
    SELECT *, quantity * CAST(price AS DECIMAL(23, 2)) AS amount
    FROM raw_orders
)
SELECT
    CAST(min(amount) AS DECIMAL(23, 2)) AS min_amount,
    CAST(max(amount) AS DECIMAL(23, 2)) AS max_amount,
    CAST(sum(amount) AS DOUBLE) / nullif(count(amount), 0) AS avg_amount,
    CAST(sum(amount) AS DECIMAL(33, 2)) AS total_revenue
FROM orders
