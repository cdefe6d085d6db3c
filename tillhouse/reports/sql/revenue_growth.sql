WITH monthly AS (
    SELECT market, date_trunc('month', order_date)::DATE AS month_start, sum(net_sales) AS total
    FROM {int_sales_enriched}
    WHERE order_date IS NOT NULL
    GROUP BY ALL
),
empty_months AS (
    SELECT market, unnest((SELECT list(DISTINCT make_date(year, month, 1)) FROM {dim_date})), 0
    FROM (SELECT DISTINCT market FROM monthly)
)
SELECT market, month_start, sum(total)::DECIMAL(34, 4) AS net_sales,
       (sum(net_sales) OVER (PARTITION BY market, year(month_start) ORDER BY month_start))
           ::DECIMAL(34, 4) AS ytd_net_sales,
       (net_sales - lag(net_sales, 1) OVER series)::DOUBLE
           / nullif(abs(lag(net_sales, 1) OVER series), 0)::DOUBLE AS mom_growth,
       (net_sales - lag(net_sales, 12) OVER series)::DOUBLE
           / nullif(abs(lag(net_sales, 12) OVER series), 0)::DOUBLE AS yoy_growth
FROM (FROM monthly UNION ALL FROM empty_months)
GROUP BY market, month_start
WINDOW series AS (PARTITION BY market ORDER BY month_start)
