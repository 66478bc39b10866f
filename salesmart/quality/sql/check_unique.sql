SELECT 'dim_country' AS table_name, 'unique' AS check_name, 'country_name' AS column_name,
       count(*) AS violations
FROM countries
WHERE country_name IN (SELECT country_name FROM countries GROUP BY ALL HAVING count(*) > 1)
UNION ALL
SELECT 'dim_category', 'unique', 'category_name', count(*)
FROM categories
WHERE category_name IN (SELECT category_name FROM categories GROUP BY ALL HAVING count(*) > 1)
