WITH orders AS (
    SELECT *, quantity * CAST(price AS DECIMAL(23, 2)) AS amount
    FROM raw_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), days AS (
    SELECT
        customer_id, order_date,
        order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS pause
    FROM orders
    GROUP BY customer_id, order_date
)
SELECT
    customer_id, order_date, order_id,
    CAST(amount AS DECIMAL(23, 2)) AS total_amount,
    rank() OVER history AS order_no,
    CAST(sum(amount) OVER history AS DECIMAL(33, 2)) AS spend_to_date,
    CAST(pause AS INTEGER) AS days_since_previous
FROM orders
JOIN days USING (customer_id, order_date)
WINDOW history AS (PARTITION BY customer_id ORDER BY order_date, order_id NULLS LAST)
