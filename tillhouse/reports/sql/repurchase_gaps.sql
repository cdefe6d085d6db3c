SELECT customer_id, order_id, order_date, order_number,
       (order_date - lag(order_date) OVER history)::INT AS days_since_previous,
       ifnull(order_value, 0)::DECIMAL(34, 4) AS net_sales,
       (sum(net_sales) OVER history)::DECIMAL(34, 4) AS net_sales_to_date
FROM {numbered_orders}
WINDOW history AS (PARTITION BY customer_id ORDER BY order_number)
