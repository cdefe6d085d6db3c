SELECT * EXCLUDE (run_no, extracted_at, cursor_date)
FROM {offered_lines}
WHERE order_date >= cursor_date
QUALIFY run_no = max(run_no) OVER (PARTITION BY row_id)
