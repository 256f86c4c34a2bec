WITH orders AS (
    SELECT *, quantity * CAST(price AS DECIMAL(23, 2)) AS amount
    FROM raw_orders
    WHERE product_name IS NOT NULL AND category IS NOT NULL
), main AS (
    SELECT product_name, category AS main_category
    FROM orders
    GROUP BY product_name, category
    QUALIFY row_number() OVER (PARTITION BY product_name ORDER BY count(*) DESC, category) = 1
)
SELECT
    product_name,
    count(DISTINCT category) AS num_categories,
    count(*) AS num_rows,
    main_category,
    count(*) FILTER (category <> main_category) AS other_rows,
    CAST(sum(amount) FILTER (category <> main_category) AS DECIMAL(33, 2)) AS other_sales
FROM orders
JOIN main USING (product_name)
GROUP BY product_name, main_category
HAVING num_categories > 1
