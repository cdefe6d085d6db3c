WITH delivered AS (
    SELECT * FROM ecom_sales
    UNION ALL
    SELECT * EXCLUDE (batch_no, extracted_at) FROM ecom_sales_feed
)
SELECT row_id, count(*) AS n_records, count(DISTINCT delivered) AS n_versions
FROM delivered
GROUP BY row_id
HAVING count(*) > 1
