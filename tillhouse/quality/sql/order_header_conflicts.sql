SELECT order_id, count(*) AS line_count,
       count(DISTINCT customer_id) AS customers, count(DISTINCT order_date) AS order_dates,
       count(DISTINCT segment) AS segments, count(DISTINCT region_id) AS regions
FROM {stg_sales}
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING greatest(customers, order_dates, segments, regions) > 1
