FROM {fct_sales} WHERE sign(sales) * sign(discount) < 0
