SELECT discount, count(*) AS line_count,
       sum(sales)::DECIMAL(20, 2) AS sales, sum(profit)::DECIMAL(20, 2) AS profit,
       sum(profit)::DOUBLE / nullif(sum(sales), 0)::DOUBLE AS weighted_margin,
       avg(profit_margin) AS avg_margin
FROM {fct_sales}
WHERE profit_margin IS NOT NULL
GROUP BY discount
