WITH flat_products AS (
    SELECT product_id, product_name, product_code, unit_price, subcategory_name, category_name
    FROM products
    JOIN subcategories USING (subcategory_id)
    JOIN categories USING (category_id)
),
flat_customers AS (
    SELECT customer_id, customer_name, email, phone, registration_date,
           city_name, region_name, country_name
    FROM customers
    JOIN cities USING (city_id)
    JOIN regions USING (region_id)
    JOIN countries USING (country_id)
),
flat_sales_people AS (
    SELECT salesperson_id, salesperson_name, hire_date, region_name, country_name
    FROM sales_people
    JOIN regions USING (region_id)
    JOIN countries USING (country_id)
),
counted(layout, table_name, row_count) AS (
    SELECT 'star', 'dim_product', count(*) FROM flat_products
    UNION ALL SELECT 'star', 'dim_customer', count(*) FROM flat_customers
    UNION ALL SELECT 'star', 'dim_salesperson', count(*) FROM flat_sales_people
    UNION ALL SELECT 'star', 'dim_time', count(*) FROM time_dimension
    UNION ALL SELECT 'star', 'sales_facts', count(*) FROM sales_facts
    UNION ALL SELECT 'snowflake', 'dim_country', count(*) FROM countries
    UNION ALL SELECT 'snowflake', 'dim_region', count(*) FROM regions
    UNION ALL SELECT 'snowflake', 'dim_city', count(*) FROM cities
    UNION ALL SELECT 'snowflake', 'dim_category', count(*) FROM categories
    UNION ALL SELECT 'snowflake', 'dim_subcategory', count(*) FROM subcategories
    UNION ALL SELECT 'snowflake', 'dim_product', count(*) FROM products
    UNION ALL SELECT 'snowflake', 'dim_customer', count(*) FROM customers
    UNION ALL SELECT 'snowflake', 'dim_salesperson', count(*) FROM sales_people
    UNION ALL SELECT 'snowflake', 'dim_time', count(*) FROM time_dimension
    UNION ALL SELECT 'snowflake', 'sales_facts', count(*) FROM sales_facts
)
SELECT * FROM counted
