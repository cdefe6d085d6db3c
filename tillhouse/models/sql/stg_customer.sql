SELECT * RENAME (customer_id AS id, email_address AS email, education_level AS edu_level)
FROM ecom_customer
