WITH trials AS (
    SELECT lookback_days, row_id, net_sales,
           (days_behind <= lookback_days AND order_date >= DATE '2018-01-01') IS TRUE AS recovered
    FROM (SELECT unnest([0, 1, 7, 30, 90, 180, 365]) AS lookback_days)
    LEFT JOIN {incremental_missed_lines} ON true
)
SELECT lookback_days,
       count(row_id) FILTER (recovered) AS recovered_lines,
       count(row_id) FILTER (NOT recovered) AS missed_lines,
       (sum(net_sales) FILTER (NOT recovered))::DECIMAL(34, 4) AS missed_net_sales
FROM trials
GROUP BY lookback_days
