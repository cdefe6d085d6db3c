SELECT model AS mart, row_count, column_count,
       if(model LIKE 'fct%', (SELECT sum(net_sales) FROM {fct_sales}), NULL)::DECIMAL(34, 4)
           AS net_sales
FROM {build_models}
JOIN (
    VALUES ('fct_sales', 16), ('fct_customer_summary', 8), ('dim_customer', 13),
           ('dim_product', 4), ('dim_region', 8), ('dim_date', 6)
) marts (model, column_count) USING (model)
