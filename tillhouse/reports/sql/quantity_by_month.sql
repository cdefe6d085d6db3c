SELECT year, month, count(*) AS line_count, sum(quantity)::BIGINT AS quantity
FROM ecom_sales JOIN {dim_date} ON date_day = order_date
GROUP BY ALL
