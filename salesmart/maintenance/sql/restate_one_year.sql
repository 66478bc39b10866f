WITH dated AS (FROM sales_facts LEFT JOIN time_dimension USING (time_id)),
restated AS (
    SELECT year, sale_id, total_amount FROM dated WHERE year IS DISTINCT FROM 2023
    UNION ALL
    SELECT DISTINCT year, sale_id, coalesce(
        try_cast(round(quantity::DECIMAL(20, 0) * unit_price * (1 - discount), 2)
                 AS DECIMAL(18, 2)),
        total_amount
    )
    FROM dated
    WHERE year = 2023
)
SELECT year AS sale_year,
       count(*) AS row_count,
       count(DISTINCT sale_id) AS distinct_sales,
       sum(total_amount)::DECIMAL(28, 2) AS total_sales
FROM restated
GROUP BY year
