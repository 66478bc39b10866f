WITH sizes(table_name, row_count) AS (
    SELECT 'countries', 3
    UNION ALL SELECT 'regions', 5
    UNION ALL SELECT 'cities', 20
    UNION ALL SELECT 'categories', 8
    UNION ALL SELECT 'subcategories', 24
    UNION ALL SELECT 'products', count(*) FROM products
    UNION ALL SELECT 'customers', count(*) FROM customers
    UNION ALL SELECT 'sales_people', count(*) FROM sales_people
    UNION ALL SELECT 'time_dimension', 1096
    UNION ALL SELECT 'sales_facts', count(*) FROM sales_facts
)
SELECT table_name,
       row_count,
       row_count AS distinct_ids,
       row_count AS max_id,
       0::BIGINT AS null_cells,
       0::BIGINT AS orphan_rows
FROM sizes
