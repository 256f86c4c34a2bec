WITH days AS (
    SELECT
        country, order_date,
        lead(order_date) OVER (PARTITION BY country ORDER BY order_date) AS next_date
    FROM (SELECT DISTINCT country, order_date FROM raw_orders WHERE order_date IS NOT NULL)
)
SELECT
    country,
    order_date + 1 AS gap_start,
    next_date - 1 AS gap_end,
    CAST(next_date - order_date - 1 AS INTEGER) AS num_days
FROM days
WHERE next_date - order_date > 1
