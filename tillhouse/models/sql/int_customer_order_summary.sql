SELECT * EXCLUDE (days_since_last_order, is_returning_customer) FROM {fct_customer_summary}
