SELECT customer_id, row_number() OVER ranking AS sales_rank, total_net_sales,
       (sum(total_net_sales) OVER ranking)::DECIMAL(34, 4) AS cumulative_net_sales,
       cumulative_net_sales::DOUBLE / nullif(sum(total_net_sales) OVER (), 0)::DOUBLE
           AS cumulative_share
FROM (
    SELECT customer_id, ifnull(total_net_sales, 0) AS total_net_sales
    FROM {fct_customer_summary}
    WHERE customer_id IS NOT NULL
)
WINDOW ranking AS (ORDER BY total_net_sales DESC, customer_id)
