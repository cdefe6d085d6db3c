-- The same as a full rebuild from the current lines.
WITH lines AS {current_lines}
FROM (WITH ecom_sales AS (FROM lines) FROM {fct_customer_summary})
