SELECT day::DATE AS date_day,
       year(day)::INT AS year,
       quarter(day)::INT AS quarter,
       concat('Q', quarter(day)) AS quarter_name,
       month(day)::INT AS month,
       strftime(day, '%b') AS month_name
FROM (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS day
    FROM ecom_sales
)
