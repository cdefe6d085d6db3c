SELECT row_id, order_id, order_date, customer_id, segment,
       if(region_code LIKE 'R%', 'R' || ltrim(region_code, 'R'), region_code) AS region_id,
       if(product_code LIKE 'P%', 'P' || ltrim(product_code, 'P'), product_code) AS product_id,
       quantity, sales, discount, profit
FROM ecom_sales
