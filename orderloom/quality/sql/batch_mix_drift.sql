-- The source table is taken as one more batch, with a null batch_no.
WITH banded AS (
    SELECT
        batch_no, country, category,
        CASE WHEN quantity >= 10 THEN 'Large' WHEN quantity >= 5 THEN 'Medium' ELSE 'Small' END
            AS order_size,
        CASE WHEN price >= 500 THEN 'Premium' WHEN price >= 100 THEN 'Standard' ELSE 'Budget' END
            AS price_category
    FROM (SELECT * FROM raw_orders UNION ALL BY NAME SELECT * FROM order_feed)
), shares AS (
    SELECT
        batch_no, dimension, value,
        count(*) / sum(count(*)) OVER (PARTITION BY batch_no, dimension) AS share
    FROM banded UNPIVOT INCLUDE NULLS (
        value FOR dimension IN (country, category, order_size, price_category)
    )
    GROUP BY batch_no, dimension, value
), signed AS (
    SELECT * FROM shares WHERE batch_no IS NOT NULL
    UNION ALL
    SELECT batches.batch_no, dimension, value, -share
    FROM shares
    JOIN (SELECT DISTINCT batch_no, dimension FROM shares) batches USING (dimension)
    WHERE shares.batch_no IS NULL AND batches.batch_no IS NOT NULL
), differences AS (
    SELECT batch_no, dimension, abs(sum(share)) AS difference, min(share) > 0 AS is_new
    FROM signed
    GROUP BY batch_no, dimension, value
)
SELECT batch_no, dimension, sum(difference) / 2 AS distance, count(*) FILTER (is_new) AS new_values
FROM differences
GROUP BY batch_no, dimension
