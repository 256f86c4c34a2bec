WITH orders AS (
    SELECT *, quantity * CAST(price AS DECIMAL(23, 2)) AS amount
    FROM raw_orders
), sorted AS (
    SELECT
        category,
        count(amount) AS n,
        list(CAST(amount AS DECIMAL(23, 2)) ORDER BY amount NULLS LAST) AS amounts
    FROM orders
    GROUP BY category
)
SELECT
    category,
    n AS num_amounts,
    amounts[(n * 25 + 99) // 100] AS p25,
    amounts[(n * 50 + 99) // 100] AS p50,
    amounts[(n * 75 + 99) // 100] AS p75,
    amounts[(n * 95 + 99) // 100] AS p95,
    amounts[(n * 99 + 99) // 100] AS p99
FROM sorted
