SELECT region_id,
       year,
       row_number() OVER (
           PARTITION BY region_id, year ORDER BY sum(total_amount) DESC NULLS LAST, product_id
       )::INTEGER AS sales_rank,
       product_id,
       product_name,
       sum(total_amount)::DOUBLE AS total_sales,
       sum(quantity)::BIGINT AS total_quantity
FROM sales_facts
JOIN time_dimension USING (time_id)
JOIN products USING (product_id)
JOIN customers USING (customer_id)
JOIN cities USING (city_id)
JOIN regions USING (region_id)
GROUP BY region_id, year, product_id, product_name
QUALIFY sales_rank <= 10
