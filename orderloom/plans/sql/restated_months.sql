-- Compares the rows themselves, not checksums.
WITH winners AS (
    SELECT order_id, order_date, customer_id, product_name, category, quantity, price, country
    FROM order_changes
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
), sides AS (
    SELECT *, false AS is_new FROM raw_orders
    UNION ALL
    SELECT *, true FROM raw_orders ANTI JOIN winners USING (order_id)
    UNION ALL
    SELECT *, true FROM winners
), counted AS (
    SELECT
        * EXCLUDE (is_new),
        quantity * CAST(price AS DECIMAL(23, 2)) AS amount,
        count(*) FILTER (NOT is_new) AS old_copies,
        count(*) FILTER (is_new) AS new_copies
    FROM sides
    GROUP BY ALL
)
SELECT
    CAST(year(order_date) AS INTEGER) AS year,
    CAST(month(order_date) AS INTEGER) AS month,
    CAST(sum(old_copies) AS BIGINT) AS old_rows,
    CAST(sum(new_copies) AS BIGINT) AS new_rows,
    CAST(sum(amount * nullif(old_copies, 0)) AS DECIMAL(33, 2)) AS old_sales,
    CAST(sum(amount * nullif(new_copies, 0)) AS DECIMAL(33, 2)) AS new_sales,
    bool_and(old_copies = new_copies) AS is_same
FROM counted
GROUP BY ALL
