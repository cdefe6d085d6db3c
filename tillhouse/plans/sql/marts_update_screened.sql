-- Each delivered version is judged as a line of its own. Each run then sees the newest so far.
WITH offers AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY row_id, run_no) AS version FROM {offered_lines}
),
judged AS (
    WITH ecom_sales AS (SELECT * REPLACE (version AS row_id) FROM offers),
         ecom_customer AS (FROM ecom_customer_next)
    SELECT row_id AS version, net_sales,
           ifnull(reasons, '') IN ('', 'future_date') AND order_date <= DATE '2024-07-01' AS ok
    FROM {quarantine_lines} JOIN {fct_sales} USING (row_id)
),
versions AS (
    SELECT *, lag(ok) OVER later AS was_ok, lead(run_no, 1, 1e9) OVER later AS next_run
    FROM offers JOIN judged USING (version)
    WINDOW later AS (PARTITION BY row_id ORDER BY run_no)
)
SELECT run::INT AS run_no,
       count(*) FILTER (v.run_no = run AND ok AND NOT was_ok) AS released,
       count(*) FILTER (v.run_no = run AND was_ok AND NOT ok) AS withdrawn,
       count(*) FILTER (NOT ok) AS quarantined_rows,
       count(*) FILTER (ok) AS fact_rows,
       count(DISTINCT [customer_id]) FILTER (ok) AS customers,
       ifnull(max(order_date) FILTER (ok) - min(order_date) FILTER (ok) + 1, 0) AS calendar_days,
       ifnull(sum(v.net_sales) FILTER (ok), 0)::DECIMAL(34, 4) AS net_sales,
       count(DISTINCT [customer_id, order_id]) FILTER (ok) AS summary_orders,
       ifnull(sum(v.net_sales) FILTER (ok), 0)::DECIMAL(34, 4) AS summary_net_sales
FROM (SELECT 0 AS run UNION SELECT run_no FROM offers)
LEFT JOIN versions v ON v.run_no <= run AND run < next_run
GROUP BY run
