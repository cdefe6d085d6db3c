FROM {fct_sales} WHERE abs(profit) > abs(sales) AND sales <> 0
