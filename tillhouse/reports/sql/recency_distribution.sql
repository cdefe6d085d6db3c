SELECT days_since_last_order // 30 * 30 AS days_from, count(*) AS customers,
       customers / sum(customers) OVER () AS customer_share
FROM {fct_customer_summary}
GROUP BY days_from
