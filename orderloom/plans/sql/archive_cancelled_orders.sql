WITH cancelled AS (
    SELECT order_id, change_id, changed_at AS cancelled_at
    FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
        AND quantity = 0
)
SELECT
    raw_orders.*,
    CAST(quantity * CAST(price AS DECIMAL(23, 2)) AS DECIMAL(23, 2)) AS total_amount,
    if(change_id IS NULL, 'target', 'archive') AS stored_in,
    change_id, cancelled_at
FROM raw_orders LEFT JOIN cancelled USING (order_id)
