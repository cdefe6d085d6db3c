FROM {fct_sales} WHERE quantity < 1
