SELECT id, first_name, last_name, format('{} {}', first_name, last_name) AS full_name,
       birth_date, (2023 - year(birth_date))::INT AS age,
       * EXCLUDE (id, first_name, last_name, birth_date)
FROM {stg_customer}
