SELECT customer_id, customer_name, email, phone, registration_date,
       city_name, region_name, country_name
FROM customers
JOIN cities USING (city_id)
JOIN regions USING (region_id)
JOIN countries USING (country_id)
