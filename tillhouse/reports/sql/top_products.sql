SELECT row_number() OVER (ORDER BY sum(net_sales) DESC NULLS LAST, product_id)::INT AS sales_rank,
       product_id, product_name, category,
       sum(net_sales)::DECIMAL(34, 4) AS net_sales, sum(profit)::DECIMAL(20, 2) AS profit
FROM {fct_sales} JOIN {dim_product} ON id = product_id
GROUP BY product_id, product_name, category
QUALIFY sales_rank <= 10
