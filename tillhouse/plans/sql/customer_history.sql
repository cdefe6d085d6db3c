SELECT *, DATE '2023-12-31' AS valid_from, NULL::DATE AS valid_to
FROM (FROM ecom_customer INTERSECT FROM ecom_customer_next)
UNION ALL
SELECT *, DATE '2023-12-31', DATE '2024-07-01'
FROM (FROM ecom_customer EXCEPT FROM ecom_customer_next)
UNION ALL
SELECT *, DATE '2024-07-01', NULL
FROM (FROM ecom_customer_next EXCEPT FROM ecom_customer)
