WITH spellings AS (
    SELECT
        country AS spelling,
        count(*) AS num_rows,
        regexp_replace(
            lower(nfc_normalize(country)), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'
        ) AS folded
    FROM raw_orders
    GROUP BY country
), standards AS (
    SELECT
        spelling,
        first(spelling) OVER (PARTITION BY folded ORDER BY num_rows DESC, spelling) AS standard
    FROM spellings
), orders AS (
    SELECT order_id, standard, quantity * CAST(price AS DECIMAL(23, 2)) AS amount
    FROM raw_orders
    LEFT JOIN standards ON country = spelling
)
SELECT
    standard AS country,
    count(order_id) AS num_orders,
    CAST(sum(amount) AS DECIMAL(33, 2)) AS total_sales,
    CAST(sum(amount) AS DOUBLE) / nullif(count(amount), 0) AS avg_order_value
FROM orders
GROUP BY standard
