WITH cents AS (
    SELECT category_id, product_id, year, quantity,
           quantity * (unit_price * 100)::HUGEINT AS gross,
           (total_amount::DECIMAL(30, 2) * 100)::HUGEINT AS net
    FROM sales_facts
    JOIN time_dimension USING (time_id)
    JOIN (SELECT product_id, subcategory_id FROM products) USING (product_id)
    JOIN subcategories USING (subcategory_id)
    JOIN categories USING (category_id)
    WHERE year IN (2023, 2024) AND gross IS NOT NULL AND net IS NOT NULL
),
years AS (
    SELECT category_id,
           sum(if(year = 2023, quantity, 0)) AS old_q, sum(if(year = 2024, quantity, 0)) AS new_q,
           sum(if(year = 2023, gross, 0)) AS old_g, sum(if(year = 2024, gross, 0)) AS new_g,
           sum(if(year = 2023, net, 0)) AS old_n, sum(if(year = 2024, net, 0)) AS new_n
    FROM cents
    GROUP BY category_id, product_id
),
effects AS (
    SELECT *,
           old_q > 0 AND new_q > 0 AS continued,
           old_g * (new_q - old_q) AS scaled,
           if(continued, sign(scaled) * ((2 * abs(scaled) + old_q) // (2 * old_q)), 0) AS volume
    FROM years
),
totals AS (
    SELECT category_id,
           sum(old_n) AS old_sales,
           sum(new_n) AS new_sales,
           sum(volume) AS volume_effect,
           sum(if(continued, new_g - old_g - volume, 0)) AS price_effect,
           sum(if(continued, 0, new_g - old_g)) AS assortment_effect,
           sum(new_n - new_g - old_n + old_g) AS discount_effect
    FROM effects
    GROUP BY category_id
)
SELECT category_id, (COLUMNS(* EXCLUDE category_id)::DECIMAL(34, 0) * 0.01)::DECIMAL(38, 2)
FROM totals
