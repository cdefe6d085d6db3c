SELECT order_id, product_id, count(*) AS line_count, min(row_id) AS first_row_id,
       count(*) - count(DISTINCT (quantity, sales, discount, profit)) AS repeated_lines
FROM {stg_sales}
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY order_id, product_id
HAVING count(*) > 1
