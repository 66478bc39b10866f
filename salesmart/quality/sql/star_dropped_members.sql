WITH dropped(table_name, member_id, broken_column, missing_id) AS (
    SELECT 'dim_product', product_id, 'subcategory_id', subcategory_id
    FROM products
    ANTI JOIN subcategories USING (subcategory_id)
    UNION ALL
    SELECT 'dim_product', product_id, 'category_id', category_id
    FROM products
    JOIN subcategories USING (subcategory_id)
    ANTI JOIN categories USING (category_id)
    UNION ALL
    SELECT 'dim_customer', customer_id, 'city_id', city_id
    FROM customers
    ANTI JOIN cities USING (city_id)
    UNION ALL
    SELECT 'dim_customer', customer_id, 'region_id', region_id
    FROM customers
    JOIN cities USING (city_id)
    ANTI JOIN regions USING (region_id)
    UNION ALL
    SELECT 'dim_customer', customer_id, 'country_id', country_id
    FROM customers
    JOIN cities USING (city_id)
    JOIN regions USING (region_id)
    ANTI JOIN countries USING (country_id)
    UNION ALL
    SELECT 'dim_salesperson', salesperson_id, 'region_id', region_id
    FROM sales_people
    ANTI JOIN regions USING (region_id)
    UNION ALL
    SELECT 'dim_salesperson', salesperson_id, 'country_id', country_id
    FROM sales_people
    JOIN regions USING (region_id)
    ANTI JOIN countries USING (country_id)
),
sales(table_name, member_id, sale_id, total_amount) AS (
    SELECT 'dim_product', product_id, sale_id, total_amount FROM sales_facts
    UNION ALL
    SELECT 'dim_customer', customer_id, sale_id, total_amount FROM sales_facts
    UNION ALL
    SELECT 'dim_salesperson', salesperson_id, sale_id, total_amount FROM sales_facts
)
SELECT dropped.*,
       count(sale_id) AS transaction_count,
       coalesce(sum(total_amount), 0)::DOUBLE AS total_sales
FROM dropped
LEFT JOIN sales USING (table_name, member_id)
GROUP BY ALL
