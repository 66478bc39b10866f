WITH sold AS (
    SELECT region_id, time_id, sum(total_amount) AS total
    FROM sales_facts
    JOIN customers USING (customer_id)
    JOIN cities USING (city_id)
    GROUP BY ALL
),
series AS (
    SELECT region_id, date, coalesce(total, 0) AS total
    FROM (SELECT region_id, time_id, date FROM regions, time_dimension)
    LEFT JOIN sold USING (region_id, time_id)
)
SELECT region_id,
       date AS sale_date,
       total::DOUBLE AS day_sales,
       avg(total) OVER (
           PARTITION BY region_id ORDER BY date RANGE INTERVAL 6 DAY PRECEDING
       )::DOUBLE AS mean_7_days,
       sum(total) OVER (PARTITION BY region_id, year(date) ORDER BY date)::DOUBLE AS year_to_date
FROM series
