SELECT if(layer = 'staging', 'extract_load', model) AS step,
       if(model IN ('int_customer_order_summary', 'fct_customer_summary'), 2, 1)
           AS finished_in_start,
       sum(row_count)::BIGINT AS row_count
FROM {build_models}
GROUP BY ALL
