WITH members(table_name, member_id) AS (
    SELECT 'products', product_id FROM products
    UNION ALL SELECT 'customers', customer_id FROM customers
    UNION ALL SELECT 'sales_people', salesperson_id FROM sales_people
),
dated AS (FROM sales_facts JOIN time_dimension USING (time_id)),
sales(table_name, member_id, year, date) AS (
    SELECT 'products', product_id, year, date FROM dated
    UNION ALL
    SELECT 'customers', customer_id, year, date FROM dated
    UNION ALL
    SELECT 'sales_people', salesperson_id, year, date FROM dated
)
SELECT table_name, member_id, max(date) AS last_sale_date
FROM members
LEFT JOIN sales USING (table_name, member_id)
GROUP BY table_name, member_id
HAVING count(*) FILTER (year = 2024) = 0
