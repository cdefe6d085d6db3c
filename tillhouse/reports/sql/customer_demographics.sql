SELECT 'age_gender' AS breakdown, (floor(age / 10) * 10)::INT AS age_band, gender,
       NULL::VARCHAR AS edu_level, count(*) AS customers, avg(annual_income) AS avg_income
FROM {dim_customer}
GROUP BY 2, 3
UNION ALL
SELECT 'education', NULL, NULL, education_level, count(*), avg(annual_income)
FROM ecom_customer
GROUP BY education_level
