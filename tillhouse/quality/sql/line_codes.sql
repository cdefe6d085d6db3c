-- Each line's three keys, raw and cleaned, and how they compare with their dimension's keys.
WITH keys AS (
    SELECT 'customer_id' AS of_column, customer_id AS key FROM ecom_customer
    UNION ALL SELECT 'product_code', product_code FROM ecom_product
    UNION ALL SELECT 'region_code', region_code FROM ecom_region
),
codes AS (
    SELECT unnest(['customer_id', 'product_code', 'region_code']) AS column_name,
           unnest([s.customer_id, product_code, region_code]) AS raw,
           unnest([s.customer_id, product_id, region_id]) AS cleaned,
           net_sales
    FROM ecom_sales s JOIN {fct_sales} USING (row_id)
)
SELECT *,
       EXISTS (FROM keys WHERE of_column = column_name AND key = raw) AS raw_is_key,
       EXISTS (FROM keys WHERE of_column = column_name AND key = cleaned) AS cleaned_is_key,
       translate(rtrim(raw, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') IN (
           SELECT translate(
               rtrim(key, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
           )
           FROM keys
           WHERE of_column = column_name
       ) AS nearly_a_key
FROM codes
