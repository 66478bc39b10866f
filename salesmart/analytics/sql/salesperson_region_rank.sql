WITH people AS (
    SELECT salesperson_id, region_id,
           count(sale_id) AS deals_count,
           coalesce(sum(total_amount), 0) AS total
    FROM sales_people
    JOIN regions USING (region_id)
    LEFT JOIN sales_facts USING (salesperson_id)
    GROUP BY salesperson_id, region_id
)
SELECT salesperson_id,
       region_id,
       deals_count,
       total::DOUBLE AS total_sales,
       rank() OVER (region ORDER BY total DESC)::INTEGER AS region_rank,
       CASE WHEN sum(total) OVER region > 0
            THEN total::DOUBLE / avg(total) OVER region END AS ratio_to_region_mean
FROM people
WINDOW region AS (PARTITION BY region_id)
