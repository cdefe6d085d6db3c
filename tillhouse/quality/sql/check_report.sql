WITH tested (model, columns) AS (VALUES
    ('ecom_customer', ['customer_id', 'first_name', 'last_name', 'annual_income']),
    ('ecom_sales',
     ['row_id', 'order_id', 'order_date', 'customer_id', 'region_code', 'product_code']),
    ('ecom_product', ['product_code', 'product', 'category']),
    ('ecom_region', ['region_code', 'region', 'city', 'market']),
    ('int_sales_enriched',
     ['row_id', 'order_id', 'order_date', 'customer_id', 'customer_segment',
      'region_id', 'product_id', 'sales', 'profit', 'net_sales']),
    ('int_customer_order_summary',
     ['customer_id', 'first_order_date', 'last_order_date',
      'total_orders', 'total_net_sales', 'total_profit']),
    ('dim_customer', ['id']),
    ('dim_product', ['id', 'product_name']),
    ('dim_region', ['id']),
    ('dim_date', ['date_day']),
    ('fct_sales', ['row_id']),
    ('fct_customer_summary', ['customer_id'])
),
sales AS {fct_sales},
all_rows AS (
    SELECT 'ecom_customer' AS model, * FROM ecom_customer
    UNION ALL BY NAME SELECT 'ecom_sales' AS model, * FROM ecom_sales
    UNION ALL BY NAME SELECT 'ecom_product' AS model, * FROM ecom_product
    UNION ALL BY NAME SELECT 'ecom_region' AS model, * FROM ecom_region
    UNION ALL BY NAME SELECT 'int_sales_enriched' AS model, * FROM {int_sales_enriched}
    UNION ALL BY NAME
        SELECT 'int_customer_order_summary' AS model, * FROM {int_customer_order_summary}
    UNION ALL BY NAME SELECT 'dim_customer' AS model, * FROM {dim_customer}
    UNION ALL BY NAME SELECT 'dim_product' AS model, * FROM {dim_product}
    UNION ALL BY NAME SELECT 'dim_region' AS model, * FROM {dim_region}
    UNION ALL BY NAME SELECT 'dim_date' AS model, * FROM {dim_date}
    UNION ALL BY NAME SELECT 'fct_sales' AS model, * FROM sales
    UNION ALL BY NAME SELECT 'fct_customer_summary' AS model, * FROM {fct_customer_summary}
),
value_counts AS (
    SELECT model, column_name, count(*) AS n
    FROM (SELECT COLUMNS(*)::VARCHAR FROM all_rows)
        UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (model))))
    GROUP BY model, column_name, value
),
results (model, test, column_name, failures) AS (
    SELECT model, 'not_null', required,
           (SELECT count(*) FROM all_rows WHERE model = t.model)
           - (SELECT ifnull(sum(n), 0) FROM value_counts
              WHERE model = t.model AND column_name = required)
    FROM (SELECT model, unnest(columns) AS required FROM tested) t
    UNION ALL
    SELECT model, 'unique', columns[1],
           (SELECT count(*) FROM value_counts
            WHERE model = t.model AND column_name = t.columns[1] AND n > 1)
    FROM tested t
    UNION ALL
    SELECT 'fct_sales', 'relationships', key,
           (SELECT count(*) FROM {orphan_lines} WHERE column_name = key)
    FROM (VALUES ('customer_id'), ('product_id'), ('region_id')) keys (key)
    UNION ALL SELECT 'fct_sales', 'rule', 'quantity', count(*) FROM {lines_without_units}
    UNION ALL SELECT 'fct_sales', 'rule', 'discount', count(*) FROM {lines_with_invalid_discount}
    UNION ALL SELECT 'fct_sales', 'rule', 'net_sales', count(*) FROM {lines_with_net_above_gross}
    UNION ALL SELECT 'fct_sales', 'rule', 'profit_margin', count(*) FROM {lines_with_extreme_margin}
    UNION ALL SELECT 'fct_sales', 'rule', 'order_date', count(*) FROM {lines_dated_in_future}
)
SELECT model, test, column_name, failures::BIGINT AS failures, failures = 0 AS passed FROM results
