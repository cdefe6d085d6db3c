WITH landed AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ecom_customer)
        UNPIVOT INCLUDE NULLS (old FOR column_name IN (COLUMNS(* EXCLUDE (customer_id))))
),
source AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ecom_customer_next)
        UNPIVOT INCLUDE NULLS (new FOR column_name IN (COLUMNS(* EXCLUDE (customer_id))))
)
SELECT customer_id, 'changed' AS change_type,
       string_agg(column_name, ',' ORDER BY ordinal_position) AS changed_columns
FROM landed
JOIN source USING (customer_id, column_name)
JOIN information_schema.columns USING (column_name)
WHERE table_name = 'ecom_customer' AND old IS DISTINCT FROM new
GROUP BY customer_id
UNION ALL
SELECT customer_id, 'added', NULL
FROM ecom_customer_next ANTI JOIN ecom_customer USING (customer_id)
UNION ALL
SELECT customer_id, 'removed', NULL
FROM ecom_customer ANTI JOIN ecom_customer_next USING (customer_id)
