SELECT year, category,
       row_number() OVER (field ORDER BY net_sales DESC NULLS LAST, product_id)::INT AS sales_rank,
       product_id, net_sales,
       net_sales::DOUBLE / nullif(sum(net_sales) OVER field, 0)::DOUBLE AS category_share
FROM (
    SELECT year(order_date)::INT AS year, category, product_id,
           sum(net_sales)::DECIMAL(34, 4) AS net_sales
    FROM {fct_sales} JOIN {dim_product} ON id = product_id
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
WINDOW field AS (PARTITION BY year, category)
QUALIFY sales_rank <= 10
