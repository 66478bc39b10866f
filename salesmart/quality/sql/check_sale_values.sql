WITH rules(check_name) AS (
    VALUES ('quantity_range'), ('discount_range'), ('price_range'), ('list_price')
),
tested(check_name, holds, total_amount) AS (
    SELECT 'quantity_range', quantity BETWEEN 1 AND 10, total_amount FROM sales_facts
    UNION ALL
    SELECT 'discount_range', discount BETWEEN 0 AND 0.2, total_amount FROM sales_facts
    UNION ALL
    SELECT 'price_range', unit_price BETWEEN 10 AND 5000, total_amount FROM sales_facts
    UNION ALL
    SELECT 'list_price', sales_facts.unit_price = products.unit_price, total_amount
    FROM sales_facts JOIN products USING (product_id)
)
SELECT check_name,
       count(holds) AS checked_rows,
       count(*) FILTER (NOT holds) AS violations,
       coalesce(sum(total_amount) FILTER (NOT holds), 0)::DOUBLE AS affected_sales
FROM rules
LEFT JOIN tested USING (check_name)
GROUP BY check_name
