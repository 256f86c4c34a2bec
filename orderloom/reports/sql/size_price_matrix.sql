WITH orders AS (
    SELECT
        quantity * CAST(price AS DECIMAL(23, 2)) AS amount,
        CAST(year(order_date) AS INTEGER) AS year,
        CASE WHEN quantity >= 10 THEN 'Large' WHEN quantity >= 5 THEN 'Medium' ELSE 'Small' END
            AS order_size,
        CASE WHEN price >= 500 THEN 'Premium' WHEN price >= 100 THEN 'Standard' ELSE 'Budget' END
            AS band
    FROM raw_orders
)
SELECT
    year, order_size,
    count(*) FILTER (band = 'Budget') AS budget_rows,
    count(*) FILTER (band = 'Standard') AS standard_rows,
    count(*) FILTER (band = 'Premium') AS premium_rows,
    CAST(sum(amount) FILTER (band = 'Budget') AS DECIMAL(33, 2)) AS budget_sales,
    CAST(sum(amount) FILTER (band = 'Standard') AS DECIMAL(33, 2)) AS standard_sales,
    CAST(sum(amount) FILTER (band = 'Premium') AS DECIMAL(33, 2)) AS premium_sales
FROM orders
GROUP BY year, order_size
