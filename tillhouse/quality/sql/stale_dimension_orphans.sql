SELECT customer_id,
       CASE WHEN in_current THEN 'needs_reload' WHEN in_landed THEN 'removed' ELSE 'unknown' END
           AS status,
       count(*) AS line_count, count(DISTINCT order_id) AS orders,
       sum(sales::DECIMAL(20, 2) * (1 - ifnull(discount, 0)))::DECIMAL(34, 4) AS net_sales
FROM (
    SELECT *,
           customer_id IN (SELECT customer_id FROM ecom_customer) AS in_landed,
           customer_id IN (SELECT customer_id FROM ecom_customer_next) AS in_current
    FROM {current_lines}
)
WHERE customer_id IS NOT NULL AND NOT (in_landed AND in_current)
GROUP BY ALL
