-- All columns but written_at, which is the time of the write.
WITH writes AS (
    SELECT 0 AS version, 'overwrite' AS operation, count(*) AS rows_written FROM raw_orders
    UNION ALL
    SELECT row_number() OVER (ORDER BY batch_no), 'append', count(*)
    FROM order_feed
    GROUP BY batch_no
)
SELECT
    *,
    CAST(sum(rows_written) OVER (ORDER BY version) AS BIGINT) AS table_rows,
    15 AS num_columns
FROM writes
ORDER BY version DESC
LIMIT 5
