WITH orders AS (
    SELECT *, quantity * CAST(price AS DECIMAL(23, 2)) AS amount
    FROM (SELECT * FROM raw_orders UNION ALL BY NAME SELECT * FROM order_feed)
)
SELECT
    CAST(year(order_date) AS INTEGER) AS year,
    CAST(month(order_date) AS INTEGER) AS month,
    count(*) FILTER (delivery_id IS NULL) AS rows_before,
    count(*) AS rows_after,
    CAST(sum(amount) FILTER (delivery_id IS NULL) AS DECIMAL(33, 2)) AS sales_before,
    CAST(sum(amount) AS DECIMAL(33, 2)) AS sales_after
FROM orders
GROUP BY ALL
HAVING rows_after > rows_before
