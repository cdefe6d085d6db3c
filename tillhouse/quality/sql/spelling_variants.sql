WITH labels AS (
    SELECT 'ecom_sales' AS table_name, column_name, spelling
    FROM ecom_sales UNPIVOT (spelling FOR column_name IN (segment))
    UNION ALL
    SELECT 'ecom_customer', column_name, spelling
    FROM ecom_customer
    UNPIVOT (spelling FOR column_name IN (
        marital_status, gender, education_level, occupation, home_owner
    ))
    UNION ALL
    SELECT 'ecom_product', column_name, spelling
    FROM ecom_product UNPIVOT (spelling FOR column_name IN (category, subcategory))
    UNION ALL
    SELECT 'ecom_region', column_name, spelling
    FROM ecom_region UNPIVOT (spelling FOR column_name IN (country, region, market))
)
SELECT table_name, column_name, spelling,
       first(spelling) OVER (
           PARTITION BY table_name, column_name, translate(
               trim(spelling, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
           )
           ORDER BY row_count DESC, spelling
       ) AS usual_spelling,
       row_count
FROM (SELECT *, count(*) AS row_count FROM labels GROUP BY ALL)
QUALIFY spelling <> usual_spelling
