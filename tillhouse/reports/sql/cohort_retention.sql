WITH lines AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE
        AS cohort_month
    FROM {fct_sales}
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention,
       sum(net_sales)::DECIMAL(34, 4) AS net_sales
FROM lines
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM lines GROUP BY ALL)
    USING (cohort_month)
GROUP BY 1, 2, 3
