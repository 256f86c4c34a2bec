WITH purchases AS (
    SELECT *
    FROM raw_orders
    WHERE quantity > 0 AND order_date IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id, product_name, order_date
        ORDER BY order_id DESC NULLS LAST, price DESC NULLS LAST
    )
), returned AS (
    SELECT
        r.product_name,
        CAST(-sum(r.quantity) AS BIGINT) AS units_returned,
        count(*) AS num_returns,
        count(*) - count(p.order_date) AS num_unmatched,
        count(*) FILTER (r.price > p.price) AS num_overpaid,
        avg(r.order_date - p.order_date) AS avg_days_held
    FROM (SELECT * FROM raw_orders WHERE quantity < 0) r
    ASOF LEFT JOIN purchases p
        ON r.customer_id = p.customer_id
        AND r.product_name = p.product_name
        AND r.order_date >= p.order_date
    GROUP BY r.product_name
), sold AS (
    SELECT product_name, CAST(sum(greatest(quantity, 0)) AS BIGINT) AS units_sold
    FROM raw_orders
    GROUP BY product_name
)
SELECT
    product_name, units_sold, units_returned,
    units_returned / nullif(units_sold, 0) AS return_rate,
    num_returns, num_unmatched, num_overpaid, avg_days_held
FROM returned
JOIN sold USING (product_name)
