WITH months AS (
    SELECT
        category,
        date_trunc('month', order_date) AS start,
        count(order_id) AS num_orders,
        CAST(sum(quantity * CAST(price AS DECIMAL(23, 2))) AS DECIMAL(33, 2)) AS sales
    FROM raw_orders
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    m.category,
    CAST(year(m.start) AS INTEGER) AS year,
    CAST(month(m.start) AS INTEGER) AS month,
    m.num_orders,
    m.sales AS total_sales,
    p.sales AS previous_month_sales,
    y.sales AS previous_year_sales,
    if(y.sales > 0, CAST(m.sales - y.sales AS DOUBLE) / CAST(y.sales AS DOUBLE), NULL)
        AS yearly_growth,
    CAST(sum(m.sales) OVER (PARTITION BY m.category, year(m.start) ORDER BY m.start)
        AS DECIMAL(33, 2)) AS year_to_date_sales
FROM months m
LEFT JOIN months p
    ON p.category IS NOT DISTINCT FROM m.category AND p.start = m.start - INTERVAL 1 MONTH
LEFT JOIN months y
    ON y.category IS NOT DISTINCT FROM m.category AND y.start = m.start - INTERVAL 12 MONTH
