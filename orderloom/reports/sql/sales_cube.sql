WITH orders AS (
    SELECT
        *,
        quantity * CAST(price AS DECIMAL(23, 2)) AS amount,
        CAST(year(order_date) AS INTEGER) AS year
    FROM raw_orders
)
SELECT
    [
        'country,category,year', 'country,category', 'country,year', 'country',
        'category,year', 'category', 'year', 'total'
    ][grouping(country, category, year) + 1] AS grouped_by,
    country, category, year,
    count(order_id) AS num_orders,
    CAST(sum(amount) AS DECIMAL(33, 2)) AS total_sales,
    CAST(sum(amount) AS DOUBLE) / nullif(count(amount), 0) AS avg_order_value,
    CAST(sum(quantity) AS BIGINT) AS total_units
FROM orders
GROUP BY CUBE (country, category, year)
HAVING count(*) > 0
