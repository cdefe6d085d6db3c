SELECT customer_id, id IS NOT NULL AS in_dimension,
       full_name, age, gender, annual_income, edu_level,
       last_order_date, total_orders, total_net_sales, total_profit, is_returning_customer
FROM {fct_customer_summary} LEFT JOIN {dim_customer} ON id = customer_id
