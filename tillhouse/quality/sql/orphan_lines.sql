SELECT row_id, column_name, missing_id
FROM (SELECT row_id, customer_id, product_id, region_id FROM {stg_sales})
    UNPIVOT (missing_id FOR column_name IN (customer_id, product_id, region_id))
WHERE CASE column_name
    WHEN 'customer_id' THEN missing_id NOT IN (SELECT customer_id FROM ecom_customer)
    WHEN 'product_id' THEN missing_id NOT IN (SELECT product_code FROM ecom_product)
    ELSE missing_id NOT IN (SELECT region_code FROM ecom_region)
END
