SELECT CASE grouping(year, quarter, month)
           WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'total' END AS grain,
       year, quarter, month,
       sum(net_sales)::DECIMAL(34, 4) AS net_sales, sum(profit)::DECIMAL(20, 2) AS profit,
       count(DISTINCT order_id) AS orders
FROM {fct_sales} JOIN {dim_date} ON date_day = order_date
GROUP BY ROLLUP (year, quarter, month)
HAVING count(*) > 0
