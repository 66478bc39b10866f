SELECT category_id,
       count(*) AS transaction_count,
       sum(total_amount)::DOUBLE / count(*) AS avg_transaction,
       median(total_amount::DOUBLE) AS median_transaction,
       count(*) FILTER (discount > 0) AS discounted_count
FROM sales_facts
JOIN products USING (product_id)
JOIN subcategories USING (subcategory_id)
JOIN categories USING (category_id)
WHERE total_amount IS NOT NULL
GROUP BY ROLLUP (category_id)
