WITH centred AS (
    SELECT
        category, product_name,
        ln(price) - avg(ln(price)) OVER product AS x,
        ln(quantity) - avg(ln(quantity)) OVER product AS y,
        min(price) OVER product < max(price) OVER product AS price_varies
    FROM raw_orders
    WHERE product_name IS NOT NULL AND quantity > 0 AND price > 0
    WINDOW product AS (PARTITION BY category, product_name)
)
SELECT
    category,
    count(*) AS num_rows,
    count(DISTINCT product_name) AS num_products,
    sum(x * y) FILTER (price_varies) / sum(x * x) FILTER (price_varies) AS elasticity
FROM centred
GROUP BY category
