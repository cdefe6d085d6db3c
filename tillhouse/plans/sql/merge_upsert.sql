SELECT merged.*,
       CASE WHEN old.row_id IS NULL THEN 'inserted'
            WHEN old.row_id NOT IN (SELECT row_id FROM ecom_sales_feed) THEN 'kept'
            WHEN old IS NOT DISTINCT FROM merged THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM (SELECT * EXCLUDE (batch_no, extracted_at) FROM {current_lines}) merged
LEFT JOIN ecom_sales old ON old.row_id = merged.row_id
