SELECT
    order_id, order_date, customer_id, product_name, category, quantity, price, country,
    CAST(quantity * CAST(price AS DECIMAL(23, 2)) AS DECIMAL(23, 2)) AS total_amount
FROM order_feed
ANTI JOIN raw_orders USING (order_id)
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at, delivery_id) = 1
