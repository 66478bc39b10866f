WITH as_text AS (
    SELECT 'countries' AS table_name, COLUMNS(*)::VARCHAR FROM countries
    UNION ALL BY NAME
    SELECT 'regions' AS table_name, COLUMNS(*)::VARCHAR FROM regions
    UNION ALL BY NAME
    SELECT 'cities' AS table_name, COLUMNS(*)::VARCHAR FROM cities
    UNION ALL BY NAME
    SELECT 'categories' AS table_name, COLUMNS(*)::VARCHAR FROM categories
    UNION ALL BY NAME
    SELECT 'subcategories' AS table_name, COLUMNS(*)::VARCHAR FROM subcategories
    UNION ALL BY NAME
    SELECT 'products' AS table_name, COLUMNS(*)::VARCHAR FROM products
    UNION ALL BY NAME
    SELECT 'customers' AS table_name, COLUMNS(*)::VARCHAR FROM customers
    UNION ALL BY NAME
    SELECT 'sales_people' AS table_name, COLUMNS(*)::VARCHAR FROM sales_people
    UNION ALL BY NAME
    SELECT 'time_dimension' AS table_name, COLUMNS(*)::VARCHAR FROM time_dimension
    UNION ALL BY NAME
    SELECT 'sales_facts' AS table_name, COLUMNS(*)::VARCHAR FROM sales_facts
),
value_counts AS (
    SELECT table_name, column_name, count(*) AS n
    FROM (UNPIVOT as_text ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE cell)
    GROUP BY table_name, column_name, cell
),
sizes AS (SELECT table_name, count(*) AS size FROM as_text GROUP BY table_name)
SELECT table_name,
       column_name,
       coalesce(max(size), 0) AS row_count,
       (row_count - coalesce(sum(n), 0))::BIGINT AS null_count,
       count(n) AS distinct_count,
       coalesce(max(n), 0) AS top_count
FROM information_schema.columns
LEFT JOIN sizes USING (table_name)
LEFT JOIN value_counts USING (table_name, column_name)
WHERE table_name IN (
    'countries', 'regions', 'cities', 'categories', 'subcategories',
    'products', 'customers', 'sales_people', 'time_dimension', 'sales_facts'
)
GROUP BY table_name, column_name
