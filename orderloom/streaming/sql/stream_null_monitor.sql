WITH hours AS (
    SELECT
        date_trunc('hour', received_at) AS hour_start,
        count(*) AS num_rows,
        count(*) - count(order_id) AS order_id,
        count(*) - count(order_date) AS order_date,
        count(*) - count(customer_id) AS customer_id,
        count(*) - count(product_name) AS product_name,
        count(*) - count(category) AS category,
        count(*) - count(quantity) AS quantity,
        count(*) - count(price) AS price,
        count(*) - count(country) AS country
    FROM order_feed
    GROUP BY hour_start
)
SELECT hour_start, column_name, num_rows, num_nulls, num_nulls * 10 > num_rows AS alert
FROM hours UNPIVOT (num_nulls FOR column_name IN (
    order_id, order_date, customer_id, product_name, category, quantity, price, country
))
