SELECT category_name,
       region_name,
       quarter,
       year,
       sum(total_amount)::DOUBLE AS total_sales,
       sum(quantity)::BIGINT AS total_quantity,
       sum(discount)::DOUBLE / count(discount) AS avg_discount,
       count(DISTINCT customer_id) AS unique_customers
FROM sales_facts
JOIN time_dimension USING (time_id)
JOIN products USING (product_id)
JOIN subcategories USING (subcategory_id)
JOIN categories USING (category_id)
JOIN customers USING (customer_id)
JOIN cities USING (city_id)
JOIN regions USING (region_id)
WHERE year IN (2023, 2024)
GROUP BY category_name, region_name, quarter, year
HAVING sum(total_amount) > 10000
ORDER BY sum(total_amount) DESC, category_name NULLS FIRST, region_name NULLS FIRST, quarter, year
