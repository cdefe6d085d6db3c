SELECT row_number() OVER (ORDER BY total_net_sales DESC NULLS LAST, customer_id)::INT AS sales_rank,
       customer_id, full_name, total_orders, total_net_sales
FROM {star_join_summary}
WHERE customer_id IS NOT NULL
QUALIFY sales_rank <= 10
