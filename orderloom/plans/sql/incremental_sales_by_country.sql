-- Recomputes the whole report for each batch.
WITH batches AS (
    SELECT DISTINCT batch_no FROM order_changes
), winners AS (
    SELECT b.batch_no, order_id, country, quantity, price
    FROM batches b
    JOIN order_changes c ON c.batch_no <= b.batch_no
    WHERE order_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY b.batch_no, order_id ORDER BY changed_at DESC, change_id DESC
    )
), originals AS (
    SELECT unnest((SELECT list(batch_no) FROM batches)) AS batch_no,
        order_id, country, quantity, price
    FROM raw_orders
), merged AS (
    SELECT * FROM originals ANTI JOIN winners USING (batch_no, order_id)
    UNION ALL
    SELECT * FROM winners
), orders AS (
    SELECT *, quantity * CAST(price AS DECIMAL(23, 2)) AS amount
    FROM merged
)
SELECT
    batch_no, country,
    count(order_id) AS num_orders,
    CAST(sum(amount) AS DECIMAL(33, 2)) AS total_sales,
    CAST(sum(amount) AS DOUBLE) / nullif(count(amount), 0) AS avg_order_value
FROM orders
GROUP BY batch_no, country
