SELECT DISTINCT
    order_id, order_date, customer_id, product_name, category, quantity, price, country,
    CAST(quantity * CAST(price AS DECIMAL(23, 2)) AS DECIMAL(23, 2)) AS total_amount
FROM order_feed
