SELECT row_number() OVER (
           ORDER BY sum(total_amount) DESC NULLS LAST, customer_id, product_id
       )::INTEGER AS row_position,
       customer_id,
       product_id,
       sum(total_amount)::DOUBLE AS total_sales,
       count(*) OVER () AS result_count
FROM sales_facts
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY customer_id, product_id
ORDER BY row_position
LIMIT 5
