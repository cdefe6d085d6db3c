SELECT (floor(annual_income / 25000) * 25000)::BIGINT AS income_from,
       count(*) AS customers, count(customer_id) AS buyers,
       count(*) FILTER (is_returning_customer) AS returning_buyers,
       sum(total_net_sales)::DECIMAL(34, 4) AS net_sales
FROM {dim_customer} LEFT JOIN {fct_customer_summary} ON id = customer_id
GROUP BY income_from
