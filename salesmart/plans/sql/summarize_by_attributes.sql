WITH weekend AS (
    SELECT subcategory_name, region_name, category_id, country_id,
           customer_id, total_amount, discount
    FROM sales_facts
    JOIN time_dimension USING (time_id)
    JOIN products USING (product_id)
    JOIN subcategories USING (subcategory_id)
    JOIN sales_people USING (salesperson_id)
    JOIN regions USING (region_id)
    WHERE year = 2024 AND weekday IN (6, 7)
),
on_layouts AS (
    SELECT 'snowflake' AS layout, * FROM weekend
    UNION ALL
    SELECT 'star', *
    FROM weekend
    SEMI JOIN categories USING (category_id)
    SEMI JOIN countries USING (country_id)
)
SELECT layout,
       subcategory_name,
       region_name,
       sum(total_amount)::DOUBLE AS total_sales,
       count(*) AS transaction_count,
       sum(discount)::DOUBLE / count(discount) AS avg_discount,
       count(DISTINCT customer_id) AS unique_customers
FROM on_layouts
GROUP BY layout, subcategory_name, region_name
HAVING sum(total_amount) > 1000
