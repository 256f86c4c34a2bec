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
), counted (rule, num_violations, num_rows) AS (
    SELECT 'missing_order_id', count(*) FILTER (missing_order_id), count(*) FROM checked
    UNION ALL
    SELECT 'repeated_order_id', count(*) FILTER (repeated_order_id), count(*) FROM checked
    UNION ALL
    SELECT 'missing_order_date', count(*) FILTER (missing_order_date), count(*) FROM checked
    UNION ALL
    SELECT 'bad_quantity', count(*) FILTER (bad_quantity), count(*) FROM checked
    UNION ALL
    SELECT 'bad_price', count(*) FILTER (bad_price), count(*) FROM checked
    UNION ALL
    SELECT 'blank_text', count(*) FILTER (blank_text), count(*) FROM checked
)
SELECT *, num_violations / nullif(num_rows, 0) AS violation_share
FROM counted
