SELECT customer_id,
       min(order_date) AS first_order_date,
       max(order_date) AS last_order_date,
       (max(max(order_date)) OVER () - max(order_date))::INT AS days_since_last_order,
       count(DISTINCT order_id) AS total_orders,
       sum(net_sales)::DECIMAL(34, 4) AS total_net_sales,
       sum(profit)::DECIMAL(20, 2) AS total_profit,
       total_orders > 1 AS is_returning_customer
FROM {fct_sales}
GROUP BY customer_id
