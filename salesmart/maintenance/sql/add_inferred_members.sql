WITH members(table_name, member_id) AS (
    SELECT 'products', product_id FROM products
    UNION ALL SELECT 'customers', customer_id FROM customers
    UNION ALL SELECT 'sales_people', salesperson_id FROM sales_people
),
dated AS (FROM sales_facts LEFT JOIN time_dimension USING (time_id)),
sales(table_name, member_id, total_amount, date) AS (
    SELECT 'products', product_id, total_amount, date FROM dated
    UNION ALL
    SELECT 'customers', customer_id, total_amount, date FROM dated
    UNION ALL
    SELECT 'sales_people', salesperson_id, total_amount, date FROM dated
)
SELECT table_name,
       member_id,
       count(*) AS transaction_count,
       sum(total_amount)::DOUBLE AS total_sales,
       min(date) AS first_sale_date
FROM sales
ANTI JOIN members USING (table_name, member_id)
WHERE member_id IS NOT NULL
GROUP BY table_name, member_id
