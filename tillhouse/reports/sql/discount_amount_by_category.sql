SELECT category, sum(sales)::DECIMAL(20, 2) AS sales,
       sum(discount_amount)::DECIMAL(32, 2) AS discount_amount,
       count(*) FILTER (discount > 0) AS discounted_lines
FROM {int_sales_enriched}
GROUP BY category
