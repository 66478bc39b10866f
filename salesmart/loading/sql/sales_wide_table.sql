SELECT sale_id, date AS sale_date,
       product_name, subcategory_name, category_name,
       customer_name, city_name, buying.region_name AS customer_region,
       salesperson_name, selling.region_name AS salesperson_region,
       quantity, sales_facts.unit_price, discount, total_amount
FROM sales_facts
JOIN time_dimension USING (time_id)
JOIN products USING (product_id)
JOIN subcategories USING (subcategory_id)
JOIN categories USING (category_id)
JOIN customers USING (customer_id)
JOIN cities USING (city_id)
JOIN regions buying ON buying.region_id = cities.region_id
JOIN sales_people USING (salesperson_id)
JOIN regions selling ON selling.region_id = sales_people.region_id
