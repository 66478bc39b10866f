SELECT month,
       month_name,
       sum(total_amount)::DOUBLE AS total_sales,
       count(*) AS transaction_count
FROM sales_facts
JOIN time_dimension USING (time_id)
WHERE year = 2023
GROUP BY month, month_name
ORDER BY month, month_name
