SELECT row_id,
       nullif(concat_ws(',',
           if(order_id IS NULL OR order_date IS NULL OR customer_id IS NULL
              OR customer_segment IS NULL OR region_id IS NULL OR product_id IS NULL
              OR sales IS NULL OR profit IS NULL, 'missing_value', NULL),
           if(customer_id IS NOT NULL AND c.id IS NULL, 'orphan_customer', NULL),
           if(product_id IS NOT NULL AND p.id IS NULL, 'orphan_product', NULL),
           if(region_id IS NOT NULL AND r.id IS NULL, 'orphan_region', NULL),
           if(quantity <= 0, 'bad_quantity', NULL),
           if(discount NOT BETWEEN 0 AND 1, 'bad_discount', NULL),
           if(net_sales > sales, 'net_above_gross', NULL),
           if(order_date > DATE '2023-12-31', 'future_date', NULL)
       ), '') AS reasons,
       reasons IS NULL AS accepted
FROM {fct_sales}
LEFT JOIN {dim_customer} c ON c.id = customer_id
LEFT JOIN {dim_product} p ON p.id = product_id
LEFT JOIN {dim_region} r ON r.id = region_id
