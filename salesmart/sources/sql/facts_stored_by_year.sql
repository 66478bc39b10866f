SELECT date AS sale_date,
       count(*) AS transaction_count,
       sum(quantity)::BIGINT AS total_quantity,
       sum(total_amount)::DOUBLE AS total_sales
FROM sales_facts
JOIN time_dimension USING (time_id)
WHERE year = 2024 AND quarter = 'Q4'
GROUP BY date
