WITH orders AS (
    SELECT *, coalesce(quantity * CAST(price AS DECIMAL(23, 2)), 0) AS amount
    FROM raw_orders
), all_rows AS (
    SELECT order_id, count(*) AS num_rows, sum(amount) AS counted FROM orders GROUP BY order_id
), variants AS (
    SELECT order_id, count(*) AS num_variants, sum(amount) AS due
    FROM (SELECT DISTINCT * FROM orders)
    GROUP BY order_id
)
SELECT
    order_id, num_rows, num_variants,
    if(num_variants = 1, 'copy', 'conflict') AS kind,
    CAST(counted - due AS DECIMAL(33, 2)) AS surplus_amount
FROM all_rows
JOIN variants USING (order_id)
WHERE num_rows > 1
