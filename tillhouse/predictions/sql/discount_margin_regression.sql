WITH points AS (
    SELECT category, ifnull(discount, 0)::DOUBLE AS x,
           (profit * 100)::DOUBLE / (sales * 100)::DOUBLE AS y
    FROM {int_sales_enriched}
    WHERE ifnull(discount, 0) BETWEEN 0 AND 1 AND profit_margin BETWEEN -1 AND 1
)
SELECT category, count(*) AS line_count,
       CASE WHEN min(x) < max(x) THEN if(min(y) < max(y), regr_slope(y, x), 0) END AS slope,
       avg(y) - slope * avg(x) AS intercept,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation,
       CASE WHEN slope < 0 THEN -intercept / slope END AS break_even_discount
FROM points
GROUP BY category
