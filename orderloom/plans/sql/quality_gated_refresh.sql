WITH checked AS (
    SELECT
        *,
        order_id IS NULL AS missing_order_id,
        count(order_id) OVER (PARTITION BY order_id) > 1 AS repeated_order_id,
        order_date IS NULL AS missing_order_date,
        coalesce(quantity, 0) <= 0 AS bad_quantity,
        coalesce(price, 0) <= 0 AS bad_price,
        coalesce(product_name, '') SIMILAR TO ' *'
            OR coalesce(category, '') SIMILAR TO ' *'
            OR coalesce(country, '') SIMILAR TO ' *' AS blank_text
    FROM raw_orders
), screened AS (
    SELECT
        *,
        nullif(concat_ws(
            ',',
            if(missing_order_id, 'missing_order_id', NULL),
            if(repeated_order_id, 'repeated_order_id', NULL),
            if(missing_order_date, 'missing_order_date', NULL),
            if(bad_quantity, 'bad_quantity', NULL),
            if(bad_price, 'bad_price', NULL),
            if(blank_text, 'blank_text', NULL)
        ), '') AS failed_rules
    FROM checked
)
SELECT
    order_id, order_date, customer_id, product_name, category, quantity, price, country,
    CAST(if(failed_rules IS NULL, quantity * CAST(price AS DECIMAL(23, 2)), NULL) AS DECIMAL(23, 2))
        AS total_amount,
    if(failed_rules IS NULL, 'published', 'quarantined') AS destination,
    failed_rules
FROM screened
