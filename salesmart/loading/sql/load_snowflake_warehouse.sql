WITH measured(table_name, source_name, row_count, null_cells, column_names) AS (
    SELECT 'dim_country', 'countries', count(*),
        2 * count(*) - count(country_id) - count(country_name),
        'country_id,country_name'
    FROM countries
    UNION ALL
    SELECT 'dim_region', 'regions', count(*),
        3 * count(*) - count(region_id) - count(region_name) - count(country_id),
        'region_id,region_name,country_id'
    FROM regions
    UNION ALL
    SELECT 'dim_city', 'cities', count(*),
        3 * count(*) - count(city_id) - count(city_name) - count(region_id),
        'city_id,city_name,region_id'
    FROM cities
    UNION ALL
    SELECT 'dim_category', 'categories', count(*),
        2 * count(*) - count(category_id) - count(category_name),
        'category_id,category_name'
    FROM categories
    UNION ALL
    SELECT 'dim_subcategory', 'subcategories', count(*),
        3 * count(*) - count(subcategory_id) - count(subcategory_name) - count(category_id),
        'subcategory_id,subcategory_name,category_id'
    FROM subcategories
    UNION ALL
    SELECT 'dim_product', 'products', count(*),
        5 * count(*) - count(product_id) - count(product_name) - count(product_code) -
        count(unit_price) - count(subcategory_id),
        'product_id,product_name,product_code,unit_price,subcategory_id'
    FROM products
    UNION ALL
    SELECT 'dim_customer', 'customers', count(*),
        6 * count(*) - count(customer_id) - count(customer_name) - count(email) -
        count(phone) - count(registration_date) - count(city_id),
        'customer_id,customer_name,email,phone,registration_date,city_id'
    FROM customers
    UNION ALL
    SELECT 'dim_salesperson', 'sales_people', count(*),
        4 * count(*) - count(salesperson_id) - count(salesperson_name) - count(hire_date) -
        count(region_id),
        'salesperson_id,salesperson_name,hire_date,region_id'
    FROM sales_people
    UNION ALL
    SELECT 'dim_time', 'time_dimension', count(*),
        9 * count(*) - count(time_id) - count(date) - count(year) - count(quarter) -
        count(month) - count(month_name) - count(day) - count(weekday) - count(weekday_name),
        'time_id,date,year,quarter,month,month_name,day,weekday,weekday_name'
    FROM time_dimension
    UNION ALL
    SELECT 'sales_facts', 'sales_facts', count(*),
        9 * count(*) - count(sale_id) - count(time_id) - count(product_id) -
        count(customer_id) - count(salesperson_id) - count(quantity) - count(unit_price) -
        count(discount) - count(total_amount),
        'sale_id,time_id,product_id,customer_id,salesperson_id,'
            || 'quantity,unit_price,discount,total_amount'
    FROM sales_facts
)
SELECT * FROM measured
