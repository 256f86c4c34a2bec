SELECT
    count(*) - count(order_id) AS order_id,
    count(*) - count(order_date) AS order_date,
    count(*) - count(customer_id) AS customer_id,
    count(*) - count(product_name) AS product_name,
    count(*) - count(category) AS category,
    count(*) - count(quantity) AS quantity,
    count(*) - count(price) AS price,
    count(*) - count(country) AS country
FROM raw_orders
