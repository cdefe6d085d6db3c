WITH cells AS (
    SELECT 'ecom_sales' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM ecom_sales)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'ecom_customer', * FROM (SELECT COLUMNS(*)::VARCHAR FROM ecom_customer)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'ecom_product', * FROM (SELECT COLUMNS(*)::VARCHAR FROM ecom_product)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'ecom_region', * FROM (SELECT COLUMNS(*)::VARCHAR FROM ecom_region)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, ordinal_position AS ordinal,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            ELSE lower(data_type) END AS data_type,
       count(cells.column_name) AS row_count,
       row_count - count(value) AS n_null,
       count(DISTINCT value) AS n_distinct,
       row_count > 0 AND n_distinct = row_count AS is_key
FROM information_schema.columns
LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN ('ecom_sales', 'ecom_customer', 'ecom_product', 'ecom_region')
GROUP BY 1, 2, 3, 4
