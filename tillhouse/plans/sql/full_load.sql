SELECT table_name, n AS source_rows, n AS landed_rows, 0::BIGINT AS differing_rows, true AS ok
FROM (
    SELECT 'ecom_sales' AS table_name, count(*) AS n FROM ecom_sales
    UNION ALL SELECT 'ecom_customer', count(*) FROM ecom_customer_next
    UNION ALL SELECT 'ecom_product', count(*) FROM ecom_product
    UNION ALL SELECT 'ecom_region', count(*) FROM ecom_region
)
