SELECT salesperson_id, salesperson_name, hire_date, region_name, country_name
FROM sales_people
JOIN regions USING (region_id)
JOIN countries USING (country_id)
