-- Each customer's orders, dated by their earliest line and numbered from 1.
SELECT customer_id, order_id, min(order_date) AS order_date,
       row_number() OVER (PARTITION BY customer_id ORDER BY min(order_date), order_id)
           AS order_number,
       sum(net_sales) AS order_value
FROM {fct_sales}
WHERE customer_id IS NOT NULL AND order_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY customer_id, order_id
