-- DuckDB divides decimals as doubles, so the unit price is worked out in whole cents.
SELECT row_id, order_id, order_date, customer_id, product_id, region_id,
       segment AS customer_segment, quantity, sales, discount, profit,
       (sales - given_away)::DECIMAL(24, 4) AS net_sales,
       profit::DOUBLE / nullif(sales, 0)::DOUBLE AS profit_margin,
       (sign(cents) * sign(units) * ((2 * abs(cents) + abs(units)) // (2 * abs(units))) * 0.01)
           ::DECIMAL(11, 2) AS unit_price,
       given_away::DECIMAL(22, 2) AS discount_amount,
       (profit > 0) IS TRUE AS is_profitable
FROM (
    SELECT *,
           (sales * 100)::BIGINT AS cents,
           nullif(quantity, 0)::BIGINT AS units,
           sales::DECIMAL(20, 2) * ifnull(discount, 0) AS given_away
    FROM {stg_sales}
)
