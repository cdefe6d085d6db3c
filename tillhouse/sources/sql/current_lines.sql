-- Each line's newest delivery, or its snapshot row if it has none.
SELECT * FROM {latest_feed_rows}
UNION ALL BY NAME
SELECT * FROM ecom_sales ANTI JOIN ecom_sales_feed USING (row_id)
