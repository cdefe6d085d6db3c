WITH offers AS (
    SELECT *, order_date >= cursor_date AS taken,
           min(run_no) FILTER (order_date >= cursor_date) OVER (PARTITION BY row_id) AS first_taken
    FROM {offered_lines}
)
SELECT run_no::INT AS run_no,
       ifnull(max(cursor_date), DATE '2018-01-01') AS cursor_before,
       count(row_id) AS offered_rows,
       count(*) FILTER (taken) AS taken_rows,
       count(*) FILTER (first_taken = run_no) AS inserted_rows,
       greatest(cursor_before, max(order_date)) AS cursor_after,
       (sum(inserted_rows) OVER (ORDER BY run_no))::BIGINT AS stored_rows
FROM (FROM offers UNION ALL BY NAME SELECT 0 AS run_no)
GROUP BY run_no
