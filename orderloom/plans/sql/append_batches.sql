-- All columns but processed_at, which is the time of the run.
SELECT
    order_id, order_date, customer_id, product_name, category, quantity, price, country,
    CAST(quantity * CAST(price AS DECIMAL(23, 2)) AS DECIMAL(23, 2)) AS total_amount,
    CAST(year(order_date) AS INTEGER) AS year,
    CAST(month(order_date) AS INTEGER) AS month,
    CAST(dayofweek(order_date) + 1 AS INTEGER) AS day_of_week,
    CASE WHEN quantity >= 10 THEN 'Large' WHEN quantity >= 5 THEN 'Medium' ELSE 'Small' END
        AS order_size,
    CASE WHEN price >= 500 THEN 'Premium' WHEN price >= 100 THEN 'Standard' ELSE 'Budget' END
        AS price_category
FROM (SELECT * FROM raw_orders UNION ALL BY NAME SELECT * FROM order_feed)
