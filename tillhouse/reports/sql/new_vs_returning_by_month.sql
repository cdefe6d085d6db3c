SELECT date_trunc('month', order_date)::DATE AS month_start, order_number > 1 AS is_repeat,
       count(*) AS orders, count(DISTINCT customer_id) AS customers,
       sum(order_value)::DECIMAL(34, 4) AS net_sales
FROM {numbered_orders}
GROUP BY ALL
