SELECT market, region, count(*) AS line_count,
       sum(net_sales)::DECIMAL(34, 4) AS net_sales, sum(profit)::DECIMAL(20, 2) AS profit
FROM {int_sales_enriched}
GROUP BY ALL
