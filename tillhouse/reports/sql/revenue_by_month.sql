SELECT year, month, month_name,
       sum(net_sales)::DECIMAL(34, 4) AS net_sales, sum(profit)::DECIMAL(20, 2) AS profit,
       count(DISTINCT order_id) AS orders
FROM {fct_sales} JOIN {dim_date} ON date_day = order_date
GROUP BY ALL
