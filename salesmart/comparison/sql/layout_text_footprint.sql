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
flat_people AS (FROM flat_customers UNION ALL BY NAME FROM flat_sales_people),
measured(column_name, snowflake, star) AS (
    SELECT 'subcategory_name',
        (SELECT [count(subcategory_name), sum(strlen(subcategory_name))] FROM subcategories),
        (SELECT [count(subcategory_name), sum(strlen(subcategory_name))] FROM flat_products)
    UNION ALL
    SELECT 'category_name',
        (SELECT [count(category_name), sum(strlen(category_name))] FROM categories),
        (SELECT [count(category_name), sum(strlen(category_name))] FROM flat_products)
    UNION ALL
    SELECT 'city_name',
        (SELECT [count(city_name), sum(strlen(city_name))] FROM cities),
        (SELECT [count(city_name), sum(strlen(city_name))] FROM flat_customers)
    UNION ALL
    SELECT 'region_name',
        (SELECT [count(region_name), sum(strlen(region_name))] FROM regions),
        (SELECT [count(region_name), sum(strlen(region_name))] FROM flat_people)
    UNION ALL
    SELECT 'country_name',
        (SELECT [count(country_name), sum(strlen(country_name))] FROM countries),
        (SELECT [count(country_name), sum(strlen(country_name))] FROM flat_people)
)
SELECT column_name,
       snowflake[1]::BIGINT AS snowflake_values,
       coalesce(snowflake[2], 0)::BIGINT AS snowflake_bytes,
       star[1]::BIGINT AS star_values,
       coalesce(star[2], 0)::BIGINT AS star_bytes
FROM measured
