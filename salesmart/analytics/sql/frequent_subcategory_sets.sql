WITH RECURSIVE entries AS (
    SELECT DISTINCT [customer_id, time_id, salesperson_id] AS basket, subcategory_id
    FROM sales_facts
    JOIN products USING (product_id)
    JOIN subcategories USING (subcategory_id)
    WHERE customer_id IS NOT NULL AND time_id IS NOT NULL AND salesperson_id IS NOT NULL
),
subsets AS (
    SELECT basket, [subcategory_id] AS ids FROM entries
    UNION ALL
    SELECT basket, list_append(ids, subcategory_id)
    FROM subsets
    JOIN entries USING (basket)
    WHERE subcategory_id > ids[-1]
)
SELECT array_to_string(ids, ',') AS subcategory_ids,
       len(ids)::INTEGER AS set_size,
       count(*) AS basket_count,
       count(*) / all_baskets AS support
FROM subsets, (SELECT count(DISTINCT basket) AS all_baskets FROM entries)
GROUP BY ids, all_baskets
HAVING count(*) * 1000 >= all_baskets
