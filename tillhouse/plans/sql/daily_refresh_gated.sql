WITH failed AS (
    SELECT model, count(*) AS tests FROM {check_report} WHERE NOT passed GROUP BY model
),
blocked AS (
    SELECT unnest(CASE model
        WHEN 'int_sales_enriched'
            THEN ['fct_sales', 'int_customer_order_summary', 'fct_customer_summary']
        WHEN 'int_customer_order_summary' THEN ['fct_customer_summary'] END)
    FROM failed
)
SELECT model,
       CASE WHEN skipped THEN 'skipped' WHEN tests > 0 THEN 'failed' ELSE 'passed' END AS status,
       if(skipped, NULL, ifnull(tests, 0))::INT AS failed_tests,
       if(skipped, NULL, row_count) AS row_count
FROM (SELECT *, model IN (FROM blocked) AS skipped FROM {build_models})
LEFT JOIN failed USING (model)
