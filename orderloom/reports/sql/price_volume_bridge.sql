-- Works in whole cents, so that each product's volume effect is exact.
WITH orders AS (
    SELECT *, year(order_date) = 2025 AS is_new, quantity * CAST(price * 100 AS HUGEINT) AS cents
    FROM raw_orders
    WHERE year(order_date) IN (2024, 2025) AND quantity > 0 AND price > 0
), products AS (
    SELECT
        category,
        sum(quantity) FILTER (NOT is_new) AS old_units,
        sum(quantity) FILTER (is_new) - old_units AS more_units,
        sum(if(is_new, 0, cents)) AS old_cents,
        sum(if(is_new, cents, 0)) AS new_cents,
        sign(more_units) * ((2 * abs(more_units) * old_cents + old_units) // (2 * old_units))
            AS volume
    FROM orders
    GROUP BY category, product_name
)
SELECT
    category,
    CAST(sum(old_cents) * 0.01 AS DECIMAL(33, 2)) AS old_sales,
    CAST(sum(new_cents) * 0.01 AS DECIMAL(33, 2)) AS new_sales,
    CAST(coalesce(sum(volume), 0) * 0.01 AS DECIMAL(33, 2)) AS volume_effect,
    CAST(coalesce(sum(new_cents - old_cents - volume), 0) * 0.01 AS DECIMAL(33, 2)) AS price_effect,
    CAST(sum(if(volume IS NULL, new_cents - old_cents, 0)) * 0.01 AS DECIMAL(33, 2)) AS range_effect
FROM products
GROUP BY category
