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
checked(layout, table_name, column_name, violations) AS (
    SELECT 'star', 'sales_facts', 'time_id', count(time_id)
    FROM sales_facts ANTI JOIN time_dimension USING (time_id)
    UNION ALL
    SELECT 'star', 'sales_facts', 'product_id', count(product_id)
    FROM sales_facts ANTI JOIN flat_products USING (product_id)
    UNION ALL
    SELECT 'star', 'sales_facts', 'customer_id', count(customer_id)
    FROM sales_facts ANTI JOIN flat_customers USING (customer_id)
    UNION ALL
    SELECT 'star', 'sales_facts', 'salesperson_id', count(salesperson_id)
    FROM sales_facts ANTI JOIN flat_sales_people USING (salesperson_id)
    UNION ALL
    SELECT 'snowflake', 'dim_region', 'country_id', count(country_id)
    FROM regions ANTI JOIN countries USING (country_id)
    UNION ALL
    SELECT 'snowflake', 'dim_city', 'region_id', count(region_id)
    FROM cities ANTI JOIN regions USING (region_id)
    UNION ALL
    SELECT 'snowflake', 'dim_subcategory', 'category_id', count(category_id)
    FROM subcategories ANTI JOIN categories USING (category_id)
    UNION ALL
    SELECT 'snowflake', 'dim_product', 'subcategory_id', count(subcategory_id)
    FROM products ANTI JOIN subcategories USING (subcategory_id)
    UNION ALL
    SELECT 'snowflake', 'dim_customer', 'city_id', count(city_id)
    FROM customers ANTI JOIN cities USING (city_id)
    UNION ALL
    SELECT 'snowflake', 'dim_salesperson', 'region_id', count(region_id)
    FROM sales_people ANTI JOIN regions USING (region_id)
    UNION ALL
    SELECT 'snowflake', 'sales_facts', 'time_id', count(time_id)
    FROM sales_facts ANTI JOIN time_dimension USING (time_id)
    UNION ALL
    SELECT 'snowflake', 'sales_facts', 'product_id', count(product_id)
    FROM sales_facts ANTI JOIN products USING (product_id)
    UNION ALL
    SELECT 'snowflake', 'sales_facts', 'customer_id', count(customer_id)
    FROM sales_facts ANTI JOIN customers USING (customer_id)
    UNION ALL
    SELECT 'snowflake', 'sales_facts', 'salesperson_id', count(salesperson_id)
    FROM sales_facts ANTI JOIN sales_people USING (salesperson_id)
)
SELECT layout, table_name, 'foreign_key' AS check_name, column_name, violations FROM checked
