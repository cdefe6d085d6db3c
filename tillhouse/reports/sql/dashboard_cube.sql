SELECT grouping(year, market, customer_segment, category)::INT AS rolled_up,
       year, market, customer_segment, category,
       sum(net_sales)::DECIMAL(34, 4) AS net_sales, sum(profit)::DECIMAL(20, 2) AS profit,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS buyers
FROM (SELECT *, year(order_date)::INT AS year FROM {int_sales_enriched})
GROUP BY CUBE (year, market, customer_segment, category)
HAVING count(*) > 0
