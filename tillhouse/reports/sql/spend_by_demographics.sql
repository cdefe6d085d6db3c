SELECT (floor(age / 10) * 10)::INT AS age_band, gender, category,
       count(DISTINCT customer_id) AS buyers,
       sum(net_sales)::DECIMAL(34, 4) AS net_sales,
       count(DISTINCT customer_id) FILTER (is_returning_customer) AS returning_buyers,
       (sum(net_sales) FILTER (is_returning_customer))::DECIMAL(34, 4) AS returning_net_sales
FROM {int_sales_enriched} JOIN {star_join_summary} USING (customer_id)
WHERE in_dimension
GROUP BY ALL
