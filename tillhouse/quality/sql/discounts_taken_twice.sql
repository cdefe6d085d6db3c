WITH levels AS (
    SELECT product_id, ifnull(discount, 0) AS level, count(*) AS lines, sum(sales) AS booked,
           booked::DOUBLE / sum(quantity) AS price
    FROM {stg_sales}
    WHERE product_id IS NOT NULL AND sales > 0 AND quantity > 0
      AND ifnull(discount, 0) >= 0 AND ifnull(discount, 0) < 1
    GROUP BY product_id, level
)
SELECT product_id, count(*) AS discount_levels,
       (sum(lines) FILTER (level > 0))::BIGINT AS discounted_lines,
       sum(booked::DECIMAL(24, 2) * level)::DECIMAL(34, 4) AS understated_net_sales
FROM levels
GROUP BY product_id
HAVING max(price) > min(price) * 1.02
   AND max(price / (1 - level)) <= min(price / (1 - level)) * 1.02
