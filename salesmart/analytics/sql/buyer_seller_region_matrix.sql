SELECT sales_people.region_id AS seller_region_id,
       cities.region_id AS buyer_region_id,
       sum(total_amount)::DOUBLE AS total_sales,
       count(*) AS transaction_count,
       count(DISTINCT customer_id) AS unique_customers,
       count(*) / sum(count(*)) OVER (PARTITION BY seller_region_id) AS share_of_seller_deals
FROM sales_facts
JOIN customers USING (customer_id)
JOIN cities USING (city_id)
JOIN sales_people USING (salesperson_id)
WHERE seller_region_id IN (SELECT region_id FROM regions)
  AND buyer_region_id IN (SELECT region_id FROM regions)
GROUP BY seller_region_id, buyer_region_id
