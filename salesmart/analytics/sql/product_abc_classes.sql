WITH earners AS (
    SELECT product_id, sum(total_amount) AS total
    FROM sales_facts
    JOIN products USING (product_id)
    GROUP BY product_id
    HAVING total > 0
),
ranked AS (
    SELECT *,
           row_number() OVER best_first AS sales_rank,
           sum(total) OVER best_first AS so_far,
           sum(total) OVER () AS overall
    FROM earners
    WINDOW best_first AS (ORDER BY total DESC, product_id)
)
SELECT product_id,
       total::DOUBLE AS total_sales,
       sales_rank,
       so_far::DOUBLE / overall AS cumulative_share,
       CASE WHEN (so_far - total) * 100 < overall * 80 THEN 'A'
            WHEN (so_far - total) * 100 < overall * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
