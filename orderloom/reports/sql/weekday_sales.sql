WITH orders AS (
    SELECT *, quantity * CAST(price AS DECIMAL(23, 2)) AS amount
    FROM raw_orders
)
SELECT
    country,
    CAST(dayofweek(order_date) + 1 AS INTEGER) AS day_of_week,
    count(order_id) AS num_orders,
    CAST(sum(amount) AS DECIMAL(33, 2)) AS total_sales,
    CAST(sum(amount) AS DOUBLE) / nullif(count(amount), 0) AS avg_order_value,
    count(DISTINCT order_date) AS num_days,
    CAST(sum(amount) AS DOUBLE) / nullif(count(DISTINCT order_date), 0) AS sales_per_day
FROM orders
GROUP BY ALL
