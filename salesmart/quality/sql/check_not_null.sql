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
null_counts AS (
    SELECT 'star' AS layout, 'dim_product' AS table_name,
           count(*) - count(COLUMNS(* EXCLUDE (product_id)))
    FROM flat_products
    UNION ALL BY NAME
    SELECT 'star' AS layout, 'dim_customer' AS table_name,
           count(*) - count(COLUMNS(* EXCLUDE (customer_id)))
    FROM flat_customers
    UNION ALL BY NAME
    SELECT 'star' AS layout, 'dim_salesperson' AS table_name,
           count(*) - count(COLUMNS(* EXCLUDE (salesperson_id)))
    FROM flat_sales_people
    UNION ALL BY NAME
    SELECT 'star' AS layout, 'dim_time' AS table_name,
           count(*) - count(COLUMNS(* EXCLUDE (time_id)))
    FROM time_dimension
    UNION ALL BY NAME
    SELECT 'star' AS layout, 'sales_facts' AS table_name,
           count(*) - count(COLUMNS(* EXCLUDE (sale_id)))
    FROM sales_facts
    UNION ALL BY NAME
    SELECT 'snowflake' AS layout, 'dim_country' AS table_name,
           count(*) - count(COLUMNS(* EXCLUDE (country_id)))
    FROM countries
    UNION ALL BY NAME
    SELECT 'snowflake' AS layout, 'dim_region' AS table_name,
           count(*) - count(COLUMNS(* EXCLUDE (region_id)))
    FROM regions
    UNION ALL BY NAME
    SELECT 'snowflake' AS layout, 'dim_city' AS table_name,
           count(*) - count(COLUMNS(* EXCLUDE (city_id)))
    FROM cities
    UNION ALL BY NAME
    SELECT 'snowflake' AS layout, 'dim_category' AS table_name,
           count(*) - count(COLUMNS(* EXCLUDE (category_id)))
    FROM categories
    UNION ALL BY NAME
    SELECT 'snowflake' AS layout, 'dim_subcategory' AS table_name,
           count(*) - count(COLUMNS(* EXCLUDE (subcategory_id)))
    FROM subcategories
    UNION ALL BY NAME
    SELECT 'snowflake' AS layout, 'dim_product' AS table_name,
           count(*) - count(COLUMNS(* EXCLUDE (product_id)))
    FROM products
    UNION ALL BY NAME
    SELECT 'snowflake' AS layout, 'dim_customer' AS table_name,
           count(*) - count(COLUMNS(* EXCLUDE (customer_id)))
    FROM customers
    UNION ALL BY NAME
    SELECT 'snowflake' AS layout, 'dim_salesperson' AS table_name,
           count(*) - count(COLUMNS(* EXCLUDE (salesperson_id)))
    FROM sales_people
    UNION ALL BY NAME
    SELECT 'snowflake' AS layout, 'dim_time' AS table_name,
           count(*) - count(COLUMNS(* EXCLUDE (time_id)))
    FROM time_dimension
    UNION ALL BY NAME
    SELECT 'snowflake' AS layout, 'sales_facts' AS table_name,
           count(*) - count(COLUMNS(* EXCLUDE (sale_id)))
    FROM sales_facts
)
SELECT layout, table_name, 'not_null' AS check_name, column_name, violations
FROM (
    UNPIVOT null_counts ON COLUMNS(* EXCLUDE (layout, table_name))
    INTO NAME column_name VALUE violations
)
WHERE column_name NOT IN ('email', 'phone', 'registration_date', 'hire_date')
