SELECT total_orders, count(*) AS customers, customers / sum(customers) OVER () AS customer_share
FROM {fct_customer_summary}
GROUP BY total_orders
