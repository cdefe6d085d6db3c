SELECT row_id, order_id, order_date, customer_id, customer_segment,
       region_id, region, market, country, product_id, category, subcategory AS sub_category,
       quantity, sales, discount, profit,
       net_sales, profit_margin, unit_price, discount_amount, is_profitable
FROM {fct_sales}
LEFT JOIN ecom_product ON product_code = product_id
LEFT JOIN ecom_region ON region_code = region_id
