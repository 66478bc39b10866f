WITH events AS (
    SELECT *, NULL::TIMESTAMP AS valid_from, true AS present FROM customers
    UNION ALL
    SELECT customer_id, customer_name, email, phone, city_id, registration_date,
           changed_at, op <> 'delete'
    FROM customer_updates
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY update_id DESC) = 1
),
changes AS (
    SELECT *,
           if(present, json_array(customer_name, email, phone, city_id, registration_date), NULL)
               AS state
    FROM events
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
),
stored AS (
    SELECT 'snowflake' AS stored_in, 0 AS version_no, * FROM customers
    UNION ALL BY NAME
    SELECT 'star' AS stored_in, 0 AS version_no, customers.*
    FROM customers
    JOIN cities USING (city_id) JOIN regions USING (region_id) JOIN countries USING (country_id)
    UNION ALL BY NAME
    SELECT 'history' AS stored_in, *,
           row_number() OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)::INTEGER
               AS version_no
    FROM changes WHERE present
),
accounts AS (
    SELECT customer_id, last(op ORDER BY changed_at, update_id) = 'delete' AS closed
    FROM customer_updates GROUP BY customer_id
)
SELECT stored_in, customer_id, version_no,
       if(closed, 'erased', customer_name) AS customer_name,
       if(closed, NULL, email) AS email,
       if(closed, NULL, phone) AS phone,
       registration_date
FROM stored LEFT JOIN accounts USING (customer_id)
