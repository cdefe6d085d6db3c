WITH day_one AS (FROM ecom_sales WHERE order_date >= DATE '2018-01-01'),
day_two AS (
    FROM {latest_feed_rows}
    WHERE order_date >= (SELECT ifnull(max(order_date), DATE '2018-01-01') FROM day_one)
),
stored AS (FROM day_two UNION ALL BY NAME FROM day_one ANTI JOIN day_two USING (row_id))
SELECT *, (customer_id IN (SELECT customer_id FROM ecom_customer_next)) IS TRUE AS in_dimension
FROM (WITH ecom_sales AS (FROM stored) FROM {fct_customer_summary})
