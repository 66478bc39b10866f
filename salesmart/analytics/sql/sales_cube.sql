SELECT grouping(category_name, region_name, year)::INTEGER AS rolled_up,
       category_name,
       region_name,
       year,
       sum(total_amount)::DOUBLE AS total_sales,
       sum(quantity)::BIGINT AS total_quantity,
       count(*) AS transaction_count,
       count(DISTINCT customer_id) AS unique_customers
FROM sales_facts
JOIN time_dimension USING (time_id)
JOIN products USING (product_id)
JOIN subcategories USING (subcategory_id)
JOIN categories USING (category_id)
JOIN customers USING (customer_id)
JOIN cities USING (city_id)
JOIN regions USING (region_id)
JOIN countries USING (country_id)
GROUP BY CUBE (category_name, region_name, year)
HAVING count(*) > 0
