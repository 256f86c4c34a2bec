WITH counts AS (
    SELECT
        column_name, spelling,
        count(*) AS num_rows,
        regexp_replace(
            lower(nfc_normalize(spelling)), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'
        ) AS folded
    FROM raw_orders UNPIVOT (spelling FOR column_name IN (country, category, product_name))
    GROUP BY column_name, spelling
), labels AS (
    SELECT
        column_name, spelling,
        first(spelling) OVER (PARTITION BY column_name, folded ORDER BY num_rows DESC, spelling)
            AS standard
    FROM counts
    WHERE folded != ''
), repaired AS (
    SELECT
        order_id,
        if(o.order_date IN (DATE '1970-01-01', DATE '2099-12-31'), NULL, o.order_date) AS day,
        customer_id, product.standard AS product_name, grouped.standard AS category, quantity,
        price, place.standard AS country,
        day IS DISTINCT FROM o.order_date OR product.standard IS DISTINCT FROM o.product_name
            OR grouped.standard IS DISTINCT FROM o.category
            OR place.standard IS DISTINCT FROM o.country AS is_repaired,
        if(order_id IS NULL, row_number() OVER (), 0) AS kept_apart
    FROM raw_orders AS o
    LEFT JOIN labels AS product
        ON product.column_name = 'product_name' AND product.spelling = o.product_name
    LEFT JOIN labels AS grouped
        ON grouped.column_name = 'category' AND grouped.spelling = o.category
    LEFT JOIN labels AS place ON place.column_name = 'country' AND place.spelling = o.country
)
SELECT
    order_id, day AS order_date, customer_id, product_name, category, quantity, price, country,
    CAST(quantity * CAST(price AS DECIMAL(23, 2)) AS DECIMAL(23, 2)) AS total_amount,
    count(*) AS source_rows,
    count(*) FILTER (is_repaired) AS repaired_rows
FROM repaired
GROUP BY order_id, day, customer_id, product_name, category, quantity, price, country, kept_apart
