FROM {fct_sales} WHERE discount NOT BETWEEN 0 AND 1
