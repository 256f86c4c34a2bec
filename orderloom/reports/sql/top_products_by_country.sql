WITH orders AS (
    SELECT *, quantity * CAST(price AS DECIMAL(23, 2)) AS amount
    FROM raw_orders
    WHERE product_name IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL
)
SELECT
    country,
    CAST(row_number() OVER (PARTITION BY country ORDER BY sum(amount) DESC, product_name)
        AS INTEGER) AS position,
    product_name,
    CAST(sum(amount) AS DECIMAL(33, 2)) AS total_sales,
    CAST(sum(quantity) AS BIGINT) AS total_units
FROM orders
GROUP BY country, product_name
QUALIFY position <= 5
