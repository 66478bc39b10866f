WITH members(table_name, member_id, member_name) AS (
    SELECT 'countries', country_id, country_name FROM countries
    UNION ALL SELECT 'regions', region_id, region_name FROM regions
    UNION ALL SELECT 'cities', city_id, city_name FROM cities
    UNION ALL SELECT 'categories', category_id, category_name FROM categories
    UNION ALL SELECT 'subcategories', subcategory_id, subcategory_name FROM subcategories
    UNION ALL SELECT 'products', product_id, product_name FROM products
    UNION ALL SELECT 'customers', customer_id, customer_name FROM customers
    UNION ALL SELECT 'sales_people', salesperson_id, salesperson_name FROM sales_people
)
SELECT table_name,
       member_name,
       count(*) AS member_count,
       min(member_id) AS min_id,
       max(member_id) AS max_id
FROM members
WHERE member_name IS NOT NULL
GROUP BY table_name, member_name
HAVING count(*) > 1
