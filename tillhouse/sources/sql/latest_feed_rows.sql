-- The newest delivery of each line. With DISTINCT ON, DuckDB may apply an outer filter first.
SELECT *
FROM ecom_sales_feed
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY batch_no DESC, extracted_at DESC) = 1
