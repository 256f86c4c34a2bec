WITH purchases AS (
    SELECT *
    FROM raw_orders
    WHERE quantity > 0 AND order_date IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id, product_name, order_date
        ORDER BY order_id DESC NULLS LAST, price DESC NULLS LAST
    )
)
SELECT
    r.order_id, r.order_date, r.customer_id, r.product_name, r.quantity,
    p.order_id AS purchase_order_id,
    p.order_date AS purchase_date,
    p.price AS purchase_price,
    CAST(r.order_date - p.order_date AS INTEGER) AS days_held
FROM (SELECT * FROM raw_orders WHERE quantity < 0) r
ASOF LEFT JOIN purchases p
    ON r.customer_id = p.customer_id
    AND r.product_name = p.product_name
    AND r.order_date >= p.order_date
