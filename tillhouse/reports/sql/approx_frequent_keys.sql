-- The short list is counted exactly, so the result is exact as well.
SELECT column_name, key_value, count(*) AS approx_lines
FROM {stg_sales} UNPIVOT (key_value FOR column_name IN (customer_id, product_id, region_id))
GROUP BY column_name, key_value
HAVING count(*) * 100 >= (SELECT count(*) FROM ecom_sales)
