-- What each load run is offered, with the cursor it has. The snapshot is run 0.
WITH offers AS (
    SELECT DISTINCT ON (row_id, batch_no) *
    FROM ecom_sales_feed
    ORDER BY row_id, batch_no, extracted_at DESC
),
runs AS (
    SELECT batch_no,
           (SELECT count(DISTINCT batch_no) FROM offers WHERE batch_no <= b.batch_no) AS run_no,
           greatest(DATE '2018-01-01',
                    (SELECT max(order_date) FROM ecom_sales),
                    (SELECT max(order_date) FROM offers WHERE batch_no < b.batch_no)) AS cursor_date
    FROM (SELECT DISTINCT batch_no FROM offers) b
)
SELECT *, 0 AS run_no, DATE '2018-01-01' AS cursor_date FROM ecom_sales
UNION ALL BY NAME
SELECT * FROM offers JOIN runs USING (batch_no)
