WITH layout_customers AS (
    SELECT 'snowflake' AS layout, customer_id FROM customers
    UNION ALL
    SELECT 'star', customer_id
    FROM customers
    JOIN cities USING (city_id)
    JOIN regions USING (region_id)
    JOIN countries USING (country_id)
)
SELECT layout,
       year,
       weekday_name,
       count(*) AS transaction_count,
       count(DISTINCT customer_id) AS unique_customers,
       sum(total_amount)::DOUBLE AS total_sales
FROM sales_facts
JOIN time_dimension USING (time_id)
JOIN layout_customers USING (customer_id)
GROUP BY layout, year, weekday_name
