WITH columns AS (
    SELECT table_name, unnest(names) AS name, generate_subscripts(names, 1) AS place
    FROM (VALUES
        ('dim_product',
         ['product_name', 'product_code', 'unit_price', 'subcategory_name', 'category_name']),
        ('dim_customer', ['customer_name', 'email', 'phone', 'registration_date',
                          'city_name', 'region_name', 'country_name']),
        ('dim_salesperson', ['salesperson_name', 'hire_date', 'region_name', 'country_name']),
        ('dim_time',
         ['date', 'year', 'quarter', 'month', 'month_name', 'day', 'weekday', 'weekday_name'])
    ) tables(table_name, names)
),
members(table_name, cells) AS (
    SELECT 'dim_product',
           [product_name, product_code, unit_price::TEXT, subcategory_name, category_name]
    FROM products JOIN subcategories USING (subcategory_id) JOIN categories USING (category_id)
    UNION ALL
    SELECT 'dim_customer',
           [customer_name, email, phone, registration_date::TEXT,
            city_name, region_name, country_name]
    FROM customers
    JOIN cities USING (city_id) JOIN regions USING (region_id) JOIN countries USING (country_id)
    UNION ALL
    SELECT 'dim_salesperson', [salesperson_name, hire_date::TEXT, region_name, country_name]
    FROM sales_people JOIN regions USING (region_id) JOIN countries USING (country_id)
    UNION ALL
    SELECT 'dim_time',
           [date::TEXT, year::TEXT, quarter, month::TEXT,
            month_name, day::TEXT, weekday::TEXT, weekday_name]
    FROM time_dimension
),
combinations AS (
    SELECT table_name, a.name AS determinant, b.name AS dependent,
           cells[a.place] AS given, cells[b.place] AS outcome, count(cells) AS n
    FROM columns a JOIN columns b USING (table_name) LEFT JOIN members USING (table_name)
    WHERE a.place <> b.place
    GROUP BY ALL
),
per_value AS (
    SELECT table_name, determinant, dependent, sum(n) AS n, max(n) AS most, count(*) AS outcomes
    FROM combinations
    GROUP BY table_name, determinant, dependent, given
)
SELECT table_name, determinant, dependent,
       sum(n)::BIGINT AS row_count,
       count(*) FILTER (n > 0) AS determinant_values,
       count(*) FILTER (outcomes > 1) AS conflicting_values,
       sum(n - most)::BIGINT AS violating_rows,
       sum(n - most) = 0 AS holds
FROM per_value
GROUP BY ALL
