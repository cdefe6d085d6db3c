SELECT row_id, order_id, order_date, year, quarter_name, month_name,
       customer_id, full_name, gender, annual_income,
       product_id, product_name, category, sub_category,
       region_id, city, country, region, market, net_sales, profit
FROM {fct_sales}
LEFT JOIN {dim_customer} c ON c.id = customer_id
LEFT JOIN {dim_product} p ON p.id = product_id
LEFT JOIN {dim_region} r ON r.id = region_id
LEFT JOIN {dim_date} ON date_day = order_date
