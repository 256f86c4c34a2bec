-- Every row is given the span of batches in which the table holds it.
WITH changes AS (
    SELECT *, count(order_id) OVER (PARTITION BY batch_no, order_id) = 1 AS accepted
    FROM (SELECT DISTINCT * FROM order_changes)
), spans AS (
    SELECT
        batch_no AS came,
        min(batch_no) OVER (lifetime GROUPS BETWEEN 1 FOLLOWING AND 1 FOLLOWING) AS went,
        rank() OVER lifetime > 1 AS replaces,
        quantity * CAST(price AS DECIMAL(23, 2)) AS amount
    FROM (SELECT * FROM raw_orders UNION ALL BY NAME SELECT * FROM changes WHERE accepted)
    WINDOW lifetime AS (PARTITION BY order_id ORDER BY batch_no NULLS FIRST)
), batches AS (
    SELECT batch_no, count(*) AS num_changes, count(*) FILTER (NOT accepted) AS num_rejected
    FROM changes
    GROUP BY batch_no
)
SELECT
    batch_no, num_changes, num_rejected,
    count(*) FILTER (came = batch_no AND replaces) AS num_updated,
    count(*) FILTER (came = batch_no AND NOT replaces) AS num_inserted,
    count(replaces) AS table_rows,
    CAST(sum(amount) AS DECIMAL(33, 2)) AS total_revenue
FROM batches
LEFT JOIN spans ON coalesce(came <= batch_no, true) AND coalesce(batch_no < went, true)
GROUP BY batch_no, num_changes, num_rejected
