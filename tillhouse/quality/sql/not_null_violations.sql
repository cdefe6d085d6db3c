WITH required AS (
    SELECT 'ecom_sales' AS table_name, row_id::VARCHAR AS row_key,
           COLUMNS(* EXCLUDE (row_id, quantity, discount)) IS NULL
    FROM ecom_sales
    UNION ALL BY NAME
    SELECT 'ecom_customer' AS table_name, customer_id AS row_key,
           COLUMNS(['first_name', 'last_name', 'annual_income']) IS NULL
    FROM ecom_customer
    UNION ALL BY NAME
    SELECT 'ecom_product' AS table_name, product_code AS row_key,
           COLUMNS(['product', 'category']) IS NULL
    FROM ecom_product
    UNION ALL BY NAME
    SELECT 'ecom_region' AS table_name, region_code AS row_key,
           COLUMNS(['region', 'city', 'market']) IS NULL
    FROM ecom_region
)
SELECT table_name, column_name, row_key
FROM required UNPIVOT (missing FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_key))))
WHERE missing
