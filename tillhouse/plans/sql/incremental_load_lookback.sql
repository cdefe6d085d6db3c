SELECT * EXCLUDE (run_no, extracted_at, cursor_date)
FROM {offered_lines}
WHERE order_date >= greatest(cursor_date - 30, DATE '2018-01-01')
QUALIFY run_no = max(run_no) OVER (PARTITION BY row_id)
