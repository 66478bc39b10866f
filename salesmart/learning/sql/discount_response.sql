WITH fits AS (
    SELECT category_id,
           count(*) AS transaction_count,
           min(discount) < max(discount) AS discounts_vary,
           min(quantity) < max(quantity) AS quantities_vary,
           regr_slope(quantity, discount) AS slope,
           regr_intercept(quantity, discount) AS intercept,
           regr_r2(quantity, discount) AS r_squared
    FROM sales_facts
    JOIN products USING (product_id)
    JOIN subcategories USING (subcategory_id)
    JOIN categories USING (category_id)
    WHERE quantity BETWEEN 1 AND 10 AND discount BETWEEN 0 AND 0.2
    GROUP BY category_id
)
SELECT category_id,
       transaction_count,
       CASE WHEN discounts_vary THEN slope END AS slope,
       CASE WHEN discounts_vary THEN intercept END AS intercept,
       CASE WHEN discounts_vary AND quantities_vary THEN r_squared END AS r_squared
FROM fits
