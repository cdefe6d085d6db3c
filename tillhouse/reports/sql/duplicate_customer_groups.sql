WITH RECURSIVE traits AS (
    SELECT customer_id, birth_date,
           nullif(translate(trim(COLUMNS(['email_address', 'first_name', 'last_name']), ' '),
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')
    FROM ecom_customer
),
links AS (
    SELECT a.customer_id AS one, b.customer_id AS other
    FROM traits a JOIN traits b USING (email_address)
    UNION
    SELECT a.customer_id, b.customer_id
    FROM traits a JOIN traits b USING (first_name, last_name, birth_date)
),
reachable AS (
    SELECT customer_id, customer_id AS reached FROM ecom_customer
    UNION
    SELECT customer_id, other FROM reachable JOIN links ON one = reached
)
SELECT customer_id, min(reached) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY customer_id
