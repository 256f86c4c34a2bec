WITH details AS (
    SELECT
        order_id, product_name, quantity, price,
        CAST(quantity * CAST(price AS DECIMAL(23, 2)) AS DECIMAL(23, 2)) AS total_amount,
        CASE WHEN quantity >= 10 THEN 'Large' WHEN quantity >= 5 THEN 'Medium' ELSE 'Small' END
            AS order_size,
        CASE WHEN price >= 500 THEN 'Premium' WHEN price >= 100 THEN 'Standard' ELSE 'Budget' END
            AS price_category
    FROM raw_orders
)
SELECT
    CAST(row_number() OVER (
        ORDER BY total_amount DESC NULLS LAST, order_id NULLS LAST, product_name NULLS LAST,
            quantity NULLS LAST, price NULLS LAST
    ) AS INTEGER) AS position,
    *
FROM details
ORDER BY position
LIMIT 10
