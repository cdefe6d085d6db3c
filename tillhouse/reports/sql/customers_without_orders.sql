SELECT id AS customer_id, full_name, email
FROM {dim_customer}
WHERE NOT EXISTS (FROM ecom_sales s WHERE s.customer_id = id)
