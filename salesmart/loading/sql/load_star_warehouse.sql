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
measured(table_name, row_count, dropped_rows, null_cells) AS (
    SELECT 'dim_product', count(*), (SELECT count(*) FROM products) - count(*),
        6 * count(*) - count(product_id) - count(product_name) - count(product_code) -
        count(unit_price) - count(subcategory_name) - count(category_name)
    FROM flat_products
    UNION ALL
    SELECT 'dim_customer', count(*), (SELECT count(*) FROM customers) - count(*),
        8 * count(*) - count(customer_id) - count(customer_name) - count(email) -
        count(phone) - count(registration_date) - count(city_name) - count(region_name) -
        count(country_name)
    FROM flat_customers
    UNION ALL
    SELECT 'dim_salesperson', count(*), (SELECT count(*) FROM sales_people) - count(*),
        5 * count(*) - count(salesperson_id) - count(salesperson_name) - count(hire_date) -
        count(region_name) - count(country_name)
    FROM flat_sales_people
    UNION ALL
    SELECT 'dim_time', count(*), (SELECT count(*) FROM time_dimension) - count(*),
        9 * count(*) - count(time_id) - count(date) - count(year) - count(quarter) -
        count(month) - count(month_name) - count(day) - count(weekday) - count(weekday_name)
    FROM time_dimension
    UNION ALL
    SELECT 'sales_facts', count(*), (SELECT count(*) FROM sales_facts) - count(*),
        9 * count(*) - count(sale_id) - count(time_id) - count(product_id) -
        count(customer_id) - count(salesperson_id) - count(quantity) - count(unit_price) -
        count(discount) - count(total_amount)
    FROM sales_facts
)
SELECT * FROM measured
