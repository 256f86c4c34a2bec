WITH days AS (
    SELECT
        country, order_date,
        count(order_id) AS num_orders,
        CAST(sum(quantity * CAST(price AS DECIMAL(23, 2))) AS DECIMAL(33, 2)) AS total_sales
    FROM raw_orders
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    CAST(sum(total_sales) OVER (timeline RANGE INTERVAL 6 DAY PRECEDING) AS DECIMAL(33, 2))
        AS sales_7d,
    CAST(sum(total_sales) OVER (timeline RANGE INTERVAL 27 DAY PRECEDING) AS DECIMAL(33, 2))
        AS sales_28d,
    CAST(sum(total_sales) OVER timeline AS DECIMAL(33, 2)) AS sales_to_date
FROM days
WINDOW timeline AS (PARTITION BY country ORDER BY order_date)
