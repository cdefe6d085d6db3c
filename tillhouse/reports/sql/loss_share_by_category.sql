SELECT category, count(*) AS line_count, count(*) FILTER (NOT is_profitable) AS loss_lines,
       loss_lines / line_count AS loss_line_share,
       count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) FILTER (NOT is_profitable) AS loss_orders,
       loss_orders / nullif(orders, 0) AS loss_order_share
FROM {int_sales_enriched}
GROUP BY category
