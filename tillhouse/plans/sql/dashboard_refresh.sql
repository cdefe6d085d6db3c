SELECT 'overview' AS page, 'kpi_overview' AS report, count(*) AS row_count FROM {kpi_overview}
UNION ALL SELECT 'overview', 'revenue_by_month', count(*) FROM {revenue_by_month}
UNION ALL SELECT 'overview', 'revenue_by_market_region', count(*) FROM {revenue_by_market_region}
UNION ALL SELECT 'overview', 'revenue_by_segment', count(*) FROM {revenue_by_segment}
UNION ALL SELECT 'overview', 'revenue_by_country', count(*) FROM {revenue_by_country}
UNION ALL SELECT 'product', 'revenue_profit_by_category', count(*) FROM {revenue_profit_by_category}
UNION ALL SELECT 'product', 'top_products', count(*) FROM {top_products}
UNION ALL SELECT 'product', 'discount_vs_margin', count(*) FROM {discount_vs_margin}
UNION ALL SELECT 'product', 'quantity_by_month', count(*) FROM {quantity_by_month}
UNION ALL SELECT 'product', 'unit_price_compare', count(*) FROM {unit_price_compare}
UNION ALL SELECT 'product', 'discount_amount_by_category', count(*)
          FROM {discount_amount_by_category}
UNION ALL SELECT 'product', 'loss_share_by_category', count(*) FROM {loss_share_by_category}
UNION ALL SELECT 'customers', 'customer_demographics', count(*) FROM {customer_demographics}
UNION ALL SELECT 'customers', 'top_customers', count(*) FROM {top_customers}
UNION ALL SELECT 'customers', 'new_vs_returning', count(*) FROM {new_vs_returning}
UNION ALL SELECT 'customers', 'recency_distribution', count(*) FROM {recency_distribution}
UNION ALL SELECT 'customers', 'orders_distribution', count(*) FROM {orders_distribution}
UNION ALL SELECT 'customers', 'revenue_by_segment', count(*) FROM {revenue_by_segment}
