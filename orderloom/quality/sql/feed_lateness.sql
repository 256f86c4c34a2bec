WITH deliveries AS (
    SELECT
        *,
        quantity * CAST(price AS DECIMAL(23, 2)) AS amount,
        CAST(CAST(received_at AS DATE) - order_date AS INTEGER) AS delay
    FROM order_feed
)
SELECT
    batch_no,
    count(*) AS num_rows,
    count(*) FILTER (order_date IS NULL) AS num_undated,
    count(*) FILTER (delay < 0) AS num_early,
    count(*) FILTER (delay > 0) AS num_late,
    (list(delay ORDER BY delay) FILTER (delay > 0))[(num_late + 1) // 2] AS median_delay_days,
    (list(delay ORDER BY delay) FILTER (delay > 0))[(num_late * 95 + 99) // 100] AS p95_delay_days,
    CAST(sum(amount) FILTER (date_trunc('month', order_date) < date_trunc('month', received_at))
        AS DECIMAL(33, 2)) AS earlier_month_sales
FROM deliveries
GROUP BY batch_no
