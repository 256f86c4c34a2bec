WITH priced AS (
    SELECT order_id, order_date, product_name, quantity, price FROM raw_orders WHERE price > 0
), medians AS (
    SELECT product_name, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM priced
    GROUP BY product_name
)
SELECT *, if(price > median_price, 'high', 'low') AS direction
FROM priced
JOIN medians USING (product_name)
WHERE price >= median_price * 10 OR price * 10 <= median_price
