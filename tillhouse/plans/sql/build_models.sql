SELECT model,
       CASE left(model, 3) WHEN 'stg' THEN 'staging' WHEN 'int' THEN 'intermediate'
            ELSE 'marts' END AS layer,
       if(layer = 'staging', 'view', 'table') AS stored_as,
       row_count
FROM (
    SELECT unnest(['stg_sales', 'int_sales_enriched', 'fct_sales']) AS model, count(*) AS row_count
    FROM ecom_sales
    UNION ALL SELECT unnest(['stg_customer', 'dim_customer']), count(*) FROM ecom_customer
    UNION ALL SELECT unnest(['stg_product', 'dim_product']), count(*) FROM ecom_product
    UNION ALL SELECT unnest(['stg_region', 'dim_region']), count(*) FROM ecom_region
    UNION ALL SELECT 'dim_date', count(*) FROM {dim_date}
    UNION ALL SELECT unnest(['int_customer_order_summary', 'fct_customer_summary']), count(*)
    FROM {fct_customer_summary}
)
