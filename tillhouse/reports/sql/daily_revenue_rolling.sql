SELECT date_day,
       ifnull(sum(s.net_sales) FILTER (order_date = date_day), 0)::DECIMAL(34, 4) AS net_sales,
       count(DISTINCT customer_id) FILTER (order_date = date_day) AS buyers,
       ifnull(sum(s.net_sales), 0)::DECIMAL(34, 4) AS net_sales_30d,
       count(DISTINCT customer_id) AS buyers_30d
FROM {dim_date} LEFT JOIN {fct_sales} s ON order_date BETWEEN date_day - 29 AND date_day
GROUP BY date_day
