WITH measured(table_name, row_count, null_cells, text_chars) AS (
    SELECT 'countries', count(*),
        2 * count(*) - count(country_id) - count(country_name),
        sum(length(concat(country_name)))
    FROM countries
    UNION ALL
    SELECT 'regions', count(*),
        3 * count(*) - count(region_id) - count(region_name) - count(country_id),
        sum(length(concat(region_name)))
    FROM regions
    UNION ALL
    SELECT 'cities', count(*),
        3 * count(*) - count(city_id) - count(city_name) - count(region_id),
        sum(length(concat(city_name)))
    FROM cities
    UNION ALL
    SELECT 'categories', count(*),
        2 * count(*) - count(category_id) - count(category_name),
        sum(length(concat(category_name)))
    FROM categories
    UNION ALL
    SELECT 'subcategories', count(*),
        3 * count(*) - count(subcategory_id) - count(subcategory_name) - count(category_id),
        sum(length(concat(subcategory_name)))
    FROM subcategories
    UNION ALL
    SELECT 'products', count(*),
        5 * count(*) - count(product_id) - count(product_name) - count(product_code) -
        count(subcategory_id) - count(unit_price),
        sum(length(concat(product_name, product_code)))
    FROM products
    UNION ALL
    SELECT 'customers', count(*),
        6 * count(*) - count(customer_id) - count(customer_name) - count(email) -
        count(phone) - count(city_id) - count(registration_date),
        sum(length(concat(customer_name, email, phone)))
    FROM customers
    UNION ALL
    SELECT 'sales_people', count(*),
        4 * count(*) - count(salesperson_id) - count(salesperson_name) - count(hire_date) -
        count(region_id),
        sum(length(concat(salesperson_name)))
    FROM sales_people
    UNION ALL
    SELECT 'time_dimension', count(*),
        9 * count(*) - count(time_id) - count(date) - count(year) - count(quarter) -
        count(month) - count(month_name) - count(day) - count(weekday) - count(weekday_name),
        sum(length(concat(quarter, month_name, weekday_name)))
    FROM time_dimension
    UNION ALL
    SELECT 'sales_facts', count(*),
        9 * count(*) - count(sale_id) - count(time_id) - count(product_id) -
        count(customer_id) - count(salesperson_id) - count(quantity) - count(unit_price) -
        count(discount) - count(total_amount),
        0
    FROM sales_facts
)
SELECT * REPLACE (coalesce(text_chars, 0)::BIGINT AS text_chars) FROM measured
