-- Values are ranked in their own type first, and compared by that rank once they are text.
WITH counts (column_name, value, place, n) AS (
    SELECT 'order_id', CAST(order_id AS VARCHAR), rank() OVER (ORDER BY order_id),
        count(*)
    FROM raw_orders GROUP BY order_id
    UNION ALL
    SELECT 'order_date', CAST(order_date AS VARCHAR), rank() OVER (ORDER BY order_date),
        count(*)
    FROM raw_orders GROUP BY order_date
    UNION ALL
    SELECT 'customer_id', CAST(customer_id AS VARCHAR), rank() OVER (ORDER BY customer_id),
        count(*)
    FROM raw_orders GROUP BY customer_id
    UNION ALL
    SELECT 'product_name', CAST(product_name AS VARCHAR), rank() OVER (ORDER BY product_name),
        count(*)
    FROM raw_orders GROUP BY product_name
    UNION ALL
    SELECT 'category', CAST(category AS VARCHAR), rank() OVER (ORDER BY category),
        count(*)
    FROM raw_orders GROUP BY category
    UNION ALL
    SELECT 'quantity', CAST(quantity AS VARCHAR), rank() OVER (ORDER BY quantity),
        count(*)
    FROM raw_orders GROUP BY quantity
    UNION ALL
    SELECT 'price', CAST(price AS VARCHAR), rank() OVER (ORDER BY price),
        count(*)
    FROM raw_orders GROUP BY price
    UNION ALL
    SELECT 'country', CAST(country AS VARCHAR), rank() OVER (ORDER BY country),
        count(*)
    FROM raw_orders GROUP BY country
)
SELECT
    column_name,
    CAST(coalesce(sum(n) FILTER (value IS NULL), 0) AS BIGINT) AS num_nulls,
    count(value) AS num_distinct,
    arg_min(value, place) AS min_value,
    arg_max(value, place) AS max_value,
    first(value ORDER BY n DESC, place) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM (SELECT column_name FROM (DESCRIBE raw_orders))
LEFT JOIN counts USING (column_name)
GROUP BY column_name
