WITH winners AS (
    SELECT * FROM customer_updates
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC
    ) = 1
),
merged AS (
    SELECT customer_id, customer_name, email, phone, city_id, registration_date,
           update_id AS last_update_id
    FROM winners
    WHERE op <> 'delete'
    UNION ALL
    SELECT *, NULL FROM customers ANTI JOIN winners USING (customer_id)
),
earlier AS (
    SELECT customer_id, customer_name, email, phone, registration_date,
           city_name, region_name, country_name
    FROM customers
    JOIN cities USING (city_id)
    JOIN regions USING (region_id)
    JOIN countries USING (country_id)
),
later AS (
    SELECT customer_id, customer_name, email, phone, registration_date,
           city_name, region_name, country_name
    FROM merged
    JOIN cities USING (city_id)
    JOIN regions USING (region_id)
    JOIN countries USING (country_id)
),
unchanged AS (FROM earlier INTERSECT FROM later)
SELECT customer_id,
       CASE WHEN earlier.customer_id IS NULL THEN 'insert'
            WHEN later.customer_id IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
       earlier.region_name AS old_region_name,
       later.region_name AS new_region_name
FROM earlier
FULL JOIN later USING (customer_id)
WHERE customer_id NOT IN (SELECT customer_id FROM unchanged)
