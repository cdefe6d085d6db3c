WITH candidates AS (
    SELECT unnest(['row_id', 'order_id', 'order_id+product_code']) AS candidate
),
keys AS (
    SELECT unnest(['row_id', 'order_id', 'order_id+product_code']) AS candidate,
           unnest([row_id::VARCHAR, order_id, hex(order_id) || '+' || product_code]) AS key
    FROM ecom_sales
)
SELECT candidate,
       ifnull(sum(n) FILTER (key IS NULL), 0)::BIGINT AS null_key_rows,
       count(key) AS distinct_keys,
       count(key) FILTER (n > 1) AS repeated_keys,
       ifnull(sum(n - 1) FILTER (key IS NOT NULL), 0)::BIGINT AS rows_lost,
       null_key_rows = 0 AND rows_lost = 0 AS is_safe
FROM candidates
LEFT JOIN (SELECT *, count(*) AS n FROM keys GROUP BY ALL) USING (candidate)
GROUP BY candidate
