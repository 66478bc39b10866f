SELECT salesperson_name,
       region_name,
       sum(total_amount)::DOUBLE AS total_sales,
       count(*) AS deals_count,
       sum(total_amount)::DOUBLE / count(total_amount) AS avg_deal_size
FROM sales_facts
JOIN sales_people USING (salesperson_id)
JOIN regions USING (region_id)
GROUP BY salesperson_id, salesperson_name, region_name
ORDER BY sum(total_amount) DESC NULLS LAST, salesperson_id
LIMIT 20
