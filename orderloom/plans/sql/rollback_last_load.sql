WITH winners AS (
    SELECT *
    FROM order_changes
    WHERE order_id IS NOT NULL AND batch_no < (SELECT max(batch_no) FROM order_changes)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
), merged AS (
    SELECT * FROM raw_orders ANTI JOIN winners USING (order_id)
    UNION ALL BY NAME
    SELECT * FROM winners
)
SELECT
    order_id, order_date, customer_id, product_name, category, quantity, price, country,
    CAST(quantity * CAST(price AS DECIMAL(23, 2)) AS DECIMAL(23, 2)) AS total_amount
FROM merged
