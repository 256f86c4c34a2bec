WITH orders AS (
    SELECT
        *,
        quantity * CAST(price AS DECIMAL(23, 2)) AS amount,
        CAST(date_trunc('month', min(order_date) OVER (PARTITION BY customer_id)) AS DATE)
            AS cohort_month
    FROM raw_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM orders GROUP BY ALL
)
SELECT
    cohort_month,
    CAST(date_diff('month', cohort_month, order_date) AS INTEGER) AS months_since,
    count(DISTINCT customer_id) AS active_customers,
    cohort_size,
    count(DISTINCT customer_id) / cohort_size AS retention,
    CAST(sum(amount) AS DECIMAL(33, 2)) AS total_sales
FROM orders
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
