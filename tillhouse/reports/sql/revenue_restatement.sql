-- Opening and closing are added up from the versions in force, not from the changes.
WITH versions AS (
    SELECT row_id, run_no, batch_no, date_trunc('month', order_date)::DATE AS month,
           ifnull(sales::DECIMAL(20, 2) * (1 - ifnull(discount, 0)), 0) AS amount
    FROM {offered_lines}
),
steps AS (
    SELECT *, lag(month) OVER later AS old_month, lag(amount) OVER later AS old_amount,
           lead(run_no, 1, 1e9) OVER later AS next_run,
           old_amount IS NOT NULL AND old_month IS DISTINCT FROM month AS moved
    FROM versions
    WINDOW later AS (PARTITION BY row_id ORDER BY run_no)
),
touched (run, batch, month_start) AS (
    SELECT run_no, batch_no, month FROM steps WHERE run_no > 0
    UNION
    SELECT run_no, batch_no, old_month FROM steps WHERE moved
)
SELECT batch AS batch_no, month_start,
       ifnull(sum(amount) FILTER (run_no < run AND next_run >= run), 0)::DECIMAL(34, 4) AS opening,
       ifnull(sum(amount) FILTER (run_no = run AND old_amount IS NULL), 0)::DECIMAL(34, 4) AS added,
       ifnull(sum(amount - old_amount) FILTER (run_no = run AND NOT moved), 0)::DECIMAL(34, 4)
           AS corrected,
       ifnull(sum(amount) FILTER (run_no = run AND moved), 0)::DECIMAL(34, 4) AS moved_in,
       (SELECT ifnull(sum(old_amount), 0) FROM steps
        WHERE run_no = run AND moved AND old_month IS NOT DISTINCT FROM month_start)::DECIMAL(34, 4)
           AS moved_out,
       ifnull(sum(amount) FILTER (run_no <= run AND next_run > run), 0)::DECIMAL(34, 4) AS closing
FROM touched JOIN steps ON month IS NOT DISTINCT FROM month_start
GROUP BY run, batch, month_start
