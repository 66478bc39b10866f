SELECT customer_id,
       customer_name,
       count(*) AS transaction_count,
       sum(total_amount)::DOUBLE AS total_sales,
       count(DISTINCT product_id) AS distinct_products,
       min(date) AS first_sale_date,
       max(date) AS last_sale_date
FROM sales_facts
JOIN customers USING (customer_id)
LEFT JOIN time_dimension USING (time_id)
GROUP BY customer_id, customer_name
