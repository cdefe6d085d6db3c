SELECT sum(net_sales)::DECIMAL(34, 4) AS net_sales, sum(profit)::DECIMAL(20, 2) AS profit,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS buyers,
       (SELECT count(*) FROM ecom_customer) AS customers
FROM {fct_sales}
