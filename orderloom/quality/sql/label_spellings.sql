WITH counts AS (
    SELECT
        column_name, spelling,
        count(*) AS num_rows,
        regexp_replace(
            lower(nfc_normalize(spelling)), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'
        ) AS folded
    FROM raw_orders UNPIVOT (spelling FOR column_name IN (country, category, product_name))
    GROUP BY column_name, spelling
)
SELECT
    column_name, spelling,
    first(spelling) OVER (PARTITION BY column_name, folded ORDER BY num_rows DESC, spelling)
        AS standard_spelling,
    num_rows
FROM counts
