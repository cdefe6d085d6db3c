SELECT if(grouping(product_id) = 1, 'category', 'product') AS grain, category, product_id,
       count(*) AS line_count, min(unit_price) AS min_price, max(unit_price) AS max_price,
       avg(unit_price) AS avg_price
FROM {int_sales_enriched}
WHERE unit_price IS NOT NULL
GROUP BY category, ROLLUP (product_id)
