WITH cells AS (
    SELECT 'ecom_sales' AS table_name, column_name, value
    FROM ecom_sales
    UNPIVOT (value FOR column_name IN (order_id, customer_id, segment, region_code, product_code))
    UNION ALL
    SELECT 'ecom_customer', column_name, value
    FROM ecom_customer
    UNPIVOT (value FOR column_name IN (
        first_name, last_name, marital_status, gender, email_address, education_level, occupation,
        home_owner
    ))
    UNION ALL
    SELECT 'ecom_product', column_name, value
    FROM ecom_product UNPIVOT (value FOR column_name IN (product, category, subcategory))
    UNION ALL
    SELECT 'ecom_region', column_name, value
    FROM ecom_region UNPIVOT (value FOR column_name IN (city, state, country, region, market))
),
keys AS (
    SELECT 'ecom_customer' AS refers_to, customer_id AS value FROM ecom_customer
    UNION ALL SELECT 'ecom_product', product_code FROM ecom_product
    UNION ALL SELECT 'ecom_region', region_code FROM ecom_region
)
SELECT table_name, column_name, refers_to, count(*) AS matched_rows, filled_rows,
       matched_rows / filled_rows AS match_share
FROM (SELECT *, count(*) OVER (PARTITION BY table_name, column_name) AS filled_rows FROM cells)
JOIN keys USING (value)
GROUP BY table_name, column_name, refers_to, filled_rows
