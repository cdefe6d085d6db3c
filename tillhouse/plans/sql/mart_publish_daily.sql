-- The first column of every mart is its key.
WITH lines AS {current_lines}
SELECT day_no, mart, row_count, row_count AS distinct_keys, net_sales
FROM (
    SELECT 1 AS day_no, * FROM {mart_export}
    UNION ALL
    SELECT 2, * FROM (
        WITH ecom_sales AS (FROM lines), ecom_customer AS (FROM ecom_customer_next)
        FROM {mart_export}
    )
)
