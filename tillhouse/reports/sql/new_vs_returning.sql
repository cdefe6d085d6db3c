SELECT is_returning_customer, count(*) AS customers,
       sum(total_net_sales)::DECIMAL(34, 4) AS net_sales,
       customers / sum(customers) OVER () AS customer_share,
       net_sales::DOUBLE / nullif(sum(net_sales) OVER (), 0)::DOUBLE AS revenue_share
FROM {fct_customer_summary}
GROUP BY is_returning_customer
