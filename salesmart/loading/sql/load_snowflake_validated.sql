WITH judged_countries AS (
    SELECT 'countries' AS table_name, country_id AS id, copies, CASE
        WHEN country_name IS NULL THEN 'null_value'
        WHEN country_id > min(country_id) OVER (PARTITION BY country_name)
            THEN 'duplicate_name'
        ELSE 'loaded'
    END AS outcome
    FROM (SELECT *, count(*) AS copies FROM countries GROUP BY ALL)
),
judged_regions AS (
    SELECT 'regions' AS table_name, region_id AS id, copies, CASE
        WHEN region_name IS NULL OR country_id IS NULL THEN 'null_value'
        WHEN country_id NOT IN (SELECT id FROM judged_countries WHERE outcome = 'loaded')
            THEN 'orphan'
        ELSE 'loaded'
    END AS outcome
    FROM (SELECT *, count(*) AS copies FROM regions GROUP BY ALL)
),
judged_cities AS (
    SELECT 'cities' AS table_name, city_id AS id, copies, CASE
        WHEN city_name IS NULL OR region_id IS NULL THEN 'null_value'
        WHEN region_id NOT IN (SELECT id FROM judged_regions WHERE outcome = 'loaded')
            THEN 'orphan'
        ELSE 'loaded'
    END AS outcome
    FROM (SELECT *, count(*) AS copies FROM cities GROUP BY ALL)
),
judged_categories AS (
    SELECT 'categories' AS table_name, category_id AS id, copies, CASE
        WHEN category_name IS NULL THEN 'null_value'
        WHEN category_id > min(category_id) OVER (PARTITION BY category_name)
            THEN 'duplicate_name'
        ELSE 'loaded'
    END AS outcome
    FROM (SELECT *, count(*) AS copies FROM categories GROUP BY ALL)
),
judged_subcategories AS (
    SELECT 'subcategories' AS table_name, subcategory_id AS id, copies, CASE
        WHEN subcategory_name IS NULL OR category_id IS NULL THEN 'null_value'
        WHEN category_id NOT IN (SELECT id FROM judged_categories WHERE outcome = 'loaded')
            THEN 'orphan'
        ELSE 'loaded'
    END AS outcome
    FROM (SELECT *, count(*) AS copies FROM subcategories GROUP BY ALL)
),
judged_products AS (
    SELECT 'products' AS table_name, product_id AS id, copies, CASE
        WHEN product_name IS NULL OR product_code IS NULL OR unit_price IS NULL OR
            subcategory_id IS NULL THEN 'null_value'
        WHEN subcategory_id NOT IN (SELECT id FROM judged_subcategories WHERE outcome = 'loaded')
            THEN 'orphan'
        ELSE 'loaded'
    END AS outcome
    FROM (SELECT *, count(*) AS copies FROM products GROUP BY ALL)
),
judged_customers AS (
    SELECT 'customers' AS table_name, customer_id AS id, copies, CASE
        WHEN customer_name IS NULL OR city_id IS NULL THEN 'null_value'
        WHEN city_id NOT IN (SELECT id FROM judged_cities WHERE outcome = 'loaded')
            THEN 'orphan'
        ELSE 'loaded'
    END AS outcome
    FROM (SELECT *, count(*) AS copies FROM customers GROUP BY ALL)
),
judged_sales_people AS (
    SELECT 'sales_people' AS table_name, salesperson_id AS id, copies, CASE
        WHEN salesperson_name IS NULL OR region_id IS NULL THEN 'null_value'
        WHEN region_id NOT IN (SELECT id FROM judged_regions WHERE outcome = 'loaded')
            THEN 'orphan'
        ELSE 'loaded'
    END AS outcome
    FROM (SELECT *, count(*) AS copies FROM sales_people GROUP BY ALL)
),
judged_time_dimension AS (
    SELECT 'time_dimension' AS table_name, time_id AS id, copies, CASE
        WHEN date IS NULL OR year IS NULL OR quarter IS NULL OR month IS NULL OR
            month_name IS NULL OR day IS NULL OR weekday IS NULL OR weekday_name IS NULL
            THEN 'null_value'
        ELSE 'loaded'
    END AS outcome
    FROM (SELECT *, count(*) AS copies FROM time_dimension GROUP BY ALL)
),
judged_sales_facts AS (
    SELECT 'sales_facts' AS table_name, sale_id AS id, copies, CASE
        WHEN time_id IS NULL OR product_id IS NULL OR customer_id IS NULL OR
            salesperson_id IS NULL OR quantity IS NULL OR unit_price IS NULL OR
            discount IS NULL OR total_amount IS NULL THEN 'null_value'
        WHEN time_id NOT IN (SELECT id FROM judged_time_dimension WHERE outcome = 'loaded')
            THEN 'orphan'
        WHEN product_id NOT IN (SELECT id FROM judged_products WHERE outcome = 'loaded')
            THEN 'orphan'
        WHEN customer_id NOT IN (SELECT id FROM judged_customers WHERE outcome = 'loaded')
            THEN 'orphan'
        WHEN salesperson_id NOT IN (SELECT id FROM judged_sales_people WHERE outcome = 'loaded')
            THEN 'orphan'
        ELSE 'loaded'
    END AS outcome
    FROM (SELECT *, count(*) AS copies FROM sales_facts GROUP BY ALL)
),
judged AS (
    FROM judged_countries
    UNION ALL FROM judged_regions
    UNION ALL FROM judged_cities
    UNION ALL FROM judged_categories
    UNION ALL FROM judged_subcategories
    UNION ALL FROM judged_products
    UNION ALL FROM judged_customers
    UNION ALL FROM judged_sales_people
    UNION ALL FROM judged_time_dimension
    UNION ALL FROM judged_sales_facts
)
SELECT table_name, outcome, count(*) AS row_count FROM judged GROUP BY ALL
UNION ALL
SELECT table_name, 'repeated', sum(copies - 1)::BIGINT FROM judged WHERE copies > 1 GROUP BY ALL
