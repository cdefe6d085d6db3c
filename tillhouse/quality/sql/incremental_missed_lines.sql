SELECT row_id, batch_no, order_date, cursor_date, (cursor_date - order_date)::INT AS days_behind,
       run_no > min(run_no) OVER (PARTITION BY row_id) AS offered_before,
       (sales::DECIMAL(20, 2) * (1 - ifnull(discount, 0)))::DECIMAL(24, 4) AS net_sales
FROM {offered_lines}
QUALIFY order_date IS NULL OR order_date < cursor_date
