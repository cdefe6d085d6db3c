SELECT category, sub_category, count(*) AS line_count,
       sum(net_sales)::DECIMAL(34, 4) AS net_sales, sum(profit)::DECIMAL(20, 2) AS profit,
       (sum(profit) < 0) IS TRUE AS is_loss
FROM {int_sales_enriched}
GROUP BY ALL
