SELECT row_id, order_id, order_date, product_id, product_name, category, discount, net_sales, profit
FROM {fct_sales} LEFT JOIN {dim_product} ON id = product_id
WHERE NOT is_profitable
