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
measured(table_name, row_count, linked_sales) AS (
    SELECT 'dim_product', count(*),
        (SELECT count(*) FROM sales_facts SEMI JOIN flat_products USING (product_id))
    FROM flat_products
    UNION ALL
    SELECT 'dim_customer', count(*),
        (SELECT count(*) FROM sales_facts SEMI JOIN flat_customers USING (customer_id))
    FROM flat_customers
    UNION ALL
    SELECT 'dim_salesperson', count(*),
        (SELECT count(*) FROM sales_facts SEMI JOIN flat_sales_people USING (salesperson_id))
    FROM flat_sales_people
    UNION ALL
    SELECT 'dim_time', count(*),
        (SELECT count(*) FROM sales_facts SEMI JOIN time_dimension USING (time_id))
    FROM time_dimension
    UNION ALL
    SELECT 'sales_facts', (SELECT count(*) FROM sales_facts), count(*)
    FROM sales_facts
    SEMI JOIN flat_products USING (product_id)
    SEMI JOIN flat_customers USING (customer_id)
    SEMI JOIN flat_sales_people USING (salesperson_id)
    SEMI JOIN time_dimension USING (time_id)
)
SELECT * FROM measured
