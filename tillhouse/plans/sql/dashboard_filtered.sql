WITH selected AS (
    FROM ecom_sales WHERE row_id IN (
        SELECT row_id FROM {int_sales_enriched}
        WHERE (year(order_date) = 2022 OR year(order_date) = 2023 AND month(order_date) IN (1, 2, 3, 11))
          AND market IN (SELECT DISTINCT market FROM ecom_region ORDER BY market NULLS LAST LIMIT 3)
          AND customer_segment IN ('Consumer', 'Corporate')
          AND category IN ('Audio', 'Garden', 'Kitchen')
    )
),
filtered AS (
    WITH ecom_sales AS (FROM selected)
    SELECT 'kpi_overview' AS report, * FROM {kpi_overview}
    UNION ALL BY NAME SELECT 'revenue_by_month' AS report, * FROM {revenue_by_month}
    UNION ALL BY NAME SELECT 'revenue_by_market_region' AS report, * FROM {revenue_by_market_region}
    UNION ALL BY NAME SELECT 'revenue_by_segment' AS report, * FROM {revenue_by_segment}
    UNION ALL BY NAME SELECT 'revenue_by_country' AS report, * FROM {revenue_by_country}
    UNION ALL BY NAME
    SELECT 'revenue_profit_by_category' AS report, * FROM {revenue_profit_by_category}
)
SELECT report, report = 'new_vs_returning' AS all_time, year, month, month_name, market, region,
       customer_segment, country, category, sub_category, is_returning_customer, line_count,
       net_sales, profit, is_loss, orders, buyers, customers, customer_share, revenue_share
FROM (FROM filtered UNION ALL BY NAME SELECT 'new_vs_returning' AS report, * FROM {new_vs_returning})
