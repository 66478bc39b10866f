WITH entries AS (
    SELECT DISTINCT [customer_id, time_id, salesperson_id] AS basket, product_id
    FROM sales_facts
    JOIN products USING (product_id)
    WHERE customer_id IS NOT NULL AND time_id IS NOT NULL AND salesperson_id IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM entries)
SELECT a.product_id AS product_a,
       b.product_id AS product_b,
       count(*) AS basket_count,
       count(*) * (SELECT count(DISTINCT basket) FROM entries) / (a.baskets * b.baskets) AS lift
FROM counted a
JOIN counted b ON a.basket = b.basket AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 3
