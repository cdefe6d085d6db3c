SELECT product_id, count(*) AS discount_levels, min(price) AS min_price, max(price) AS max_price,
       max_price - min_price > 0.01 AS varies
FROM (
    SELECT product_id,
           (((sum(sales * 200)::HUGEINT + sum(quantity)) // (2 * sum(quantity)))::BIGINT * 0.01)
               ::DECIMAL(11, 2) AS price
    FROM {stg_sales}
    WHERE product_id IS NOT NULL AND sales > 0 AND quantity > 0
    GROUP BY product_id, ifnull(discount, 0)
)
GROUP BY product_id
HAVING count(*) > 1
