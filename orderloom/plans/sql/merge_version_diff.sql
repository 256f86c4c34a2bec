WITH winners AS (
    SELECT *
    FROM order_changes
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
), compared AS (
    SELECT
        w.order_id,
        count(r.order_id) AS old_rows,
        concat_ws(
            ',',
            if(bool_or(r.order_date IS DISTINCT FROM w.order_date), 'order_date', NULL),
            if(bool_or(r.customer_id IS DISTINCT FROM w.customer_id), 'customer_id', NULL),
            if(bool_or(r.product_name IS DISTINCT FROM w.product_name), 'product_name', NULL),
            if(bool_or(r.category IS DISTINCT FROM w.category), 'category', NULL),
            if(bool_or(r.quantity IS DISTINCT FROM w.quantity), 'quantity', NULL),
            if(bool_or(r.price IS DISTINCT FROM w.price), 'price', NULL),
            if(bool_or(r.country IS DISTINCT FROM w.country), 'country', NULL)
        ) AS differing,
        coalesce(max(w.quantity * CAST(w.price AS DECIMAL(23, 2))), 0) AS new_amount,
        coalesce(sum(r.quantity * CAST(r.price AS DECIMAL(23, 2))), 0) AS old_amount
    FROM winners w
    LEFT JOIN raw_orders r ON r.order_id = w.order_id
    GROUP BY w.order_id
)
SELECT
    order_id,
    CASE WHEN old_rows = 0 THEN 'inserted' WHEN differing <> '' THEN 'updated' ELSE 'collapsed' END
        AS change_type,
    old_rows,
    if(change_type = 'updated', differing, NULL) AS changed_columns,
    CAST(new_amount - old_amount AS DECIMAL(33, 2)) AS revenue_change
FROM compared
WHERE old_rows <> 1 OR differing <> ''
