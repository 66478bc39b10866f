WITH layouts(layout) AS (VALUES ('star'), ('snowflake')),
reports(query_name) AS (
    VALUES ('sales_by_region'), ('top_products'), ('monthly_trend'),
           ('salesperson_performance'), ('category_region_quarter')
),
layout_regions AS (
    SELECT 'snowflake' AS layout, * FROM regions
    UNION ALL
    SELECT 'star', * FROM regions SEMI JOIN countries USING (country_id)
),
results(layout, query_name, total_sales, other_columns) AS (
    SELECT layout, 'sales_by_region', sum(total_amount),
           json_array(region_name, count(*), avg(total_amount))
    FROM sales_facts
    JOIN customers USING (customer_id)
    JOIN cities USING (city_id)
    JOIN layout_regions USING (region_id)
    GROUP BY layout, region_name

    UNION ALL
    SELECT layout, 'top_products', sum(total_amount),
           json_array(product_name, category_name, sum(quantity))
    FROM layouts, sales_facts
    JOIN products USING (product_id)
    JOIN subcategories USING (subcategory_id)
    JOIN categories USING (category_id)
    GROUP BY layout, product_id, product_name, category_name
    QUALIFY row_number() OVER (
        PARTITION BY layout ORDER BY sum(total_amount) DESC, product_id
    ) <= 10

    UNION ALL
    SELECT layout, 'monthly_trend', sum(total_amount), json_array(month, month_name, count(*))
    FROM layouts, sales_facts
    JOIN time_dimension USING (time_id)
    WHERE year = 2023
    GROUP BY layout, month, month_name

    UNION ALL
    SELECT layout, 'salesperson_performance', sum(total_amount),
           json_array(salesperson_name, region_name, count(*), avg(total_amount))
    FROM sales_facts
    JOIN sales_people USING (salesperson_id)
    JOIN layout_regions USING (region_id)
    GROUP BY layout, salesperson_id, salesperson_name, region_name
    QUALIFY row_number() OVER (
        PARTITION BY layout ORDER BY sum(total_amount) DESC, salesperson_id
    ) <= 20

    UNION ALL
    SELECT layout, 'category_region_quarter', sum(total_amount),
           json_array(category_name, region_name, quarter, year,
                      sum(quantity), avg(discount), count(DISTINCT customer_id))
    FROM sales_facts
    JOIN time_dimension USING (time_id)
    JOIN products USING (product_id)
    JOIN subcategories USING (subcategory_id)
    JOIN categories USING (category_id)
    JOIN customers USING (customer_id)
    JOIN cities USING (city_id)
    JOIN layout_regions USING (region_id)
    WHERE year IN (2023, 2024)
    GROUP BY layout, category_name, region_name, quarter, year
    HAVING sum(total_amount) > 10000
),
copies AS (
    SELECT query_name,
           count(*) FILTER (layout = 'star') AS star,
           count(*) FILTER (layout = 'snowflake') AS snowflake
    FROM results
    GROUP BY query_name, total_sales, other_columns
)
SELECT query_name,
       coalesce(sum(star), 0)::BIGINT AS star_rows,
       coalesce(sum(snowflake), 0)::BIGINT AS snowflake_rows,
       sum(greatest(star - snowflake, 0))::BIGINT AS only_star,
       sum(greatest(snowflake - star, 0))::BIGINT AS only_snowflake
FROM reports
LEFT JOIN copies USING (query_name)
GROUP BY query_name
