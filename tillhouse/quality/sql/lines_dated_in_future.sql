FROM {fct_sales} WHERE order_date > DATE '2023-12-31'
