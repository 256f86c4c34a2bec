WITH orders AS (
    SELECT
        *,
        quantity * CAST(price AS DECIMAL(23, 2)) AS amount,
        CAST(received_at AS DATE) - order_date <= 7 AS on_time
    FROM order_feed
    WHERE order_date IS NOT NULL
)
SELECT
    order_date, category,
    count(order_id) FILTER (on_time) AS num_orders,
    CAST(sum(amount) FILTER (on_time) AS DECIMAL(33, 2)) AS total_sales,
    CAST(sum(quantity) FILTER (on_time) AS BIGINT) AS total_units,
    count(*) FILTER (NOT on_time) AS late_rows
FROM orders
GROUP BY order_date, category
