WITH changes AS (
    SELECT DISTINCT
        *,
        struct_pack(order_date, customer_id, product_name, category, quantity, price, country)
            AS content
    FROM order_changes
    WHERE order_id IS NOT NULL
), openers AS (
    SELECT *
    FROM changes
    QUALIFY content
        IS DISTINCT FROM lag(content) OVER (PARTITION BY order_id ORDER BY changed_at, change_id)
)
SELECT
    order_id, order_date, customer_id, product_name, category, quantity, price, country,
    row_number() OVER versions AS version_no,
    change_id,
    changed_at AS valid_from,
    lead(changed_at) OVER versions AS valid_to
FROM openers
WINDOW versions AS (PARTITION BY order_id ORDER BY changed_at, change_id)
