SELECT
    CAST(year(order_date) AS INTEGER) AS year,
    CAST(month(order_date) AS INTEGER) AS month,
    count(*) AS num_rows,
    count(DISTINCT product_name) AS num_products,
    CAST(sum(quantity * CAST(price AS DECIMAL(23, 2))) AS DECIMAL(33, 2)) AS total_sales
FROM raw_orders
GROUP BY ALL
