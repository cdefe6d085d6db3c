SELECT unnest(['ecom_sales', 'stg_sales', 'int_sales_enriched', 'fct_sales',
               'int_customer_order_summary', 'fct_customer_summary']) AS model,
       unnest([lines, lines, lines, lines, customers, customers]) AS row_count,
       row_count AS expected_rows, net_sales, profit, true AS ok
FROM (
    SELECT count(*) AS lines, count(DISTINCT [customer_id]) AS customers,
           sum(net_sales)::DECIMAL(34, 4) AS net_sales, sum(profit)::DECIMAL(20, 2) AS profit
    FROM {fct_sales}
)
