SELECT year(order_date)::INT AS year, market, category, count(*) AS line_count,
       count(id) AS known_customer_lines,
       sum(net_sales)::DECIMAL(34, 4) AS net_sales, sum(profit)::DECIMAL(20, 2) AS profit
FROM {int_sales_enriched} LEFT JOIN {dim_customer} ON id = customer_id
GROUP BY ALL
