WITH orders AS (
    SELECT *, quantity * CAST(price AS DECIMAL(23, 2)) AS amount
    FROM raw_orders
    WHERE product_name IS NOT NULL
), ranked AS (
    SELECT
        product_name,
        CAST(sum(amount) AS DECIMAL(33, 2)) AS total_sales,
        row_number() OVER ranking AS position,
        sum(sum(amount)) OVER ranking AS so_far,
        sum(sum(amount)) OVER () AS overall
    FROM orders
    GROUP BY product_name
    HAVING sum(amount) > 0
    WINDOW ranking AS (ORDER BY sum(amount) DESC, product_name)
)
SELECT
    product_name, total_sales, position,
    CAST(so_far AS DOUBLE) / CAST(overall AS DOUBLE) AS cumulative_share,
    CASE
        WHEN (so_far - total_sales) * 100 < overall * 80 THEN 'A'
        WHEN (so_far - total_sales) * 100 < overall * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
