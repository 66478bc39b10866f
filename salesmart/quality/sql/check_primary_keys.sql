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
    SELECT 'star', 'dim_product', 'product_id', sum(n) FILTER (id IS NULL OR n > 1)
    FROM (SELECT product_id AS id, count(*) AS n FROM flat_products GROUP BY id)
    UNION ALL
    SELECT 'star', 'dim_customer', 'customer_id', sum(n) FILTER (id IS NULL OR n > 1)
    FROM (SELECT customer_id AS id, count(*) AS n FROM flat_customers GROUP BY id)
    UNION ALL
    SELECT 'star', 'dim_salesperson', 'salesperson_id', sum(n) FILTER (id IS NULL OR n > 1)
    FROM (SELECT salesperson_id AS id, count(*) AS n FROM flat_sales_people GROUP BY id)
    UNION ALL
    SELECT 'star', 'dim_time', 'time_id', sum(n) FILTER (id IS NULL OR n > 1)
    FROM (SELECT time_id AS id, count(*) AS n FROM time_dimension GROUP BY id)
    UNION ALL
    SELECT 'star', 'sales_facts', 'sale_id', sum(n) FILTER (id IS NULL OR n > 1)
    FROM (SELECT sale_id AS id, count(*) AS n FROM sales_facts GROUP BY id)
    UNION ALL
    SELECT 'snowflake', 'dim_country', 'country_id', sum(n) FILTER (id IS NULL OR n > 1)
    FROM (SELECT country_id AS id, count(*) AS n FROM countries GROUP BY id)
    UNION ALL
    SELECT 'snowflake', 'dim_region', 'region_id', sum(n) FILTER (id IS NULL OR n > 1)
    FROM (SELECT region_id AS id, count(*) AS n FROM regions GROUP BY id)
    UNION ALL
    SELECT 'snowflake', 'dim_city', 'city_id', sum(n) FILTER (id IS NULL OR n > 1)
    FROM (SELECT city_id AS id, count(*) AS n FROM cities GROUP BY id)
    UNION ALL
    SELECT 'snowflake', 'dim_category', 'category_id', sum(n) FILTER (id IS NULL OR n > 1)
    FROM (SELECT category_id AS id, count(*) AS n FROM categories GROUP BY id)
    UNION ALL
    SELECT 'snowflake', 'dim_subcategory', 'subcategory_id', sum(n) FILTER (id IS NULL OR n > 1)
    FROM (SELECT subcategory_id AS id, count(*) AS n FROM subcategories GROUP BY id)
    UNION ALL
    SELECT 'snowflake', 'dim_product', 'product_id', sum(n) FILTER (id IS NULL OR n > 1)
    FROM (SELECT product_id AS id, count(*) AS n FROM products GROUP BY id)
    UNION ALL
    SELECT 'snowflake', 'dim_customer', 'customer_id', sum(n) FILTER (id IS NULL OR n > 1)
    FROM (SELECT customer_id AS id, count(*) AS n FROM customers GROUP BY id)
    UNION ALL
    SELECT 'snowflake', 'dim_salesperson', 'salesperson_id', sum(n) FILTER (id IS NULL OR n > 1)
    FROM (SELECT salesperson_id AS id, count(*) AS n FROM sales_people GROUP BY id)
    UNION ALL
    SELECT 'snowflake', 'dim_time', 'time_id', sum(n) FILTER (id IS NULL OR n > 1)
    FROM (SELECT time_id AS id, count(*) AS n FROM time_dimension GROUP BY id)
    UNION ALL
    SELECT 'snowflake', 'sales_facts', 'sale_id', sum(n) FILTER (id IS NULL OR n > 1)
    FROM (SELECT sale_id AS id, count(*) AS n FROM sales_facts GROUP BY id)
)
SELECT layout, table_name, 'primary_key' AS check_name, column_name,
       coalesce(violations, 0)::BIGINT AS violations
FROM checked
