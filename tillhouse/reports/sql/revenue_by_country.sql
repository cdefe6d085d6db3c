SELECT country,
       sum(net_sales)::DECIMAL(34, 4) AS net_sales, sum(profit)::DECIMAL(20, 2) AS profit,
       count(DISTINCT order_id) AS orders
FROM {int_sales_enriched}
GROUP BY ALL
