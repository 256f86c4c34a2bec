WITH items AS (
    SELECT DISTINCT customer_id, order_date, product_name AS name
    FROM raw_orders
    WHERE quantity > 0
        AND customer_id IS NOT NULL AND order_date IS NOT NULL AND product_name IS NOT NULL
), baskets AS (
    SELECT count(*) AS total, greatest(3, (count(*) + 999) // 1000) AS needed
    FROM (SELECT DISTINCT customer_id, order_date FROM items)
), singles AS (
    SELECT *, count(*) OVER (PARTITION BY name) / (SELECT total FROM baskets) AS share
    FROM items
    QUALIFY count(*) OVER (PARTITION BY name) >= (SELECT needed FROM baskets)
), sets_1 AS (
    SELECT customer_id, order_date, [name] AS names, share AS by_chance FROM singles
), sets_2 AS (
    SELECT customer_id, order_date, s.names || [p.name] AS names,
        s.by_chance * p.share AS by_chance,
        count(*) OVER (PARTITION BY s.names, p.name) AS n
    FROM sets_1 s
    JOIN singles p USING (customer_id, order_date)
    WHERE p.name > s.names[-1]
    QUALIFY count(*) OVER (PARTITION BY s.names, p.name) >= (SELECT needed FROM baskets)
), sets_3 AS (
    SELECT customer_id, order_date, s.names || [p.name] AS names,
        s.by_chance * p.share AS by_chance,
        count(*) OVER (PARTITION BY s.names, p.name) AS n
    FROM sets_2 s
    JOIN singles p USING (customer_id, order_date)
    WHERE p.name > s.names[-1]
    QUALIFY count(*) OVER (PARTITION BY s.names, p.name) >= (SELECT needed FROM baskets)
), sets_4 AS (
    SELECT customer_id, order_date, s.names || [p.name] AS names,
        s.by_chance * p.share AS by_chance,
        count(*) OVER (PARTITION BY s.names, p.name) AS n
    FROM sets_3 s
    JOIN singles p USING (customer_id, order_date)
    WHERE p.name > s.names[-1]
    QUALIFY count(*) OVER (PARTITION BY s.names, p.name) >= (SELECT needed FROM baskets)
)
SELECT DISTINCT
    names[1] AS product_1, names[2] AS product_2, names[3] AS product_3, names[4] AS product_4,
    n AS num_baskets,
    n / (SELECT total FROM baskets) AS support,
    n / (SELECT total FROM baskets) / by_chance AS lift
FROM (FROM sets_2 UNION ALL FROM sets_3 UNION ALL FROM sets_4)
