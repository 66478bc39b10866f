WITH moves AS (
    SELECT customer_id, changed_at, arg_max_null(city_id, update_id) AS city_id
    FROM customer_updates
    WHERE op <> 'delete'
    GROUP BY customer_id, changed_at
    UNION ALL
    SELECT customer_id, TIMESTAMP '0001-01-01', city_id FROM customers
),
sales AS (
    SELECT customer_id, year, total_amount, date + INTERVAL 1 DAY AS day_end
    FROM sales_facts
    JOIN time_dimension USING (time_id)
)
SELECT region_name, year, sum(total_amount)::DOUBLE AS total_sales, count(*) AS transaction_count
FROM sales
ASOF JOIN moves ON sales.customer_id = moves.customer_id AND day_end > changed_at
JOIN cities USING (city_id)
JOIN regions USING (region_id)
GROUP BY region_name, year
