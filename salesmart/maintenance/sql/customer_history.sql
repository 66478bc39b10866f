WITH events AS (
    SELECT *, NULL::TIMESTAMP AS valid_from, true AS present FROM customers
    UNION ALL
    SELECT customer_id, customer_name, email, phone, city_id, registration_date,
           changed_at, op <> 'delete'
    FROM customer_updates
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY update_id DESC) = 1
),
states AS (
    SELECT *,
           CASE WHEN present
                THEN json_array(customer_name, email, phone, city_id, registration_date)
           END AS state
    FROM events
),
changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
)
SELECT customer_id,
       count(state) OVER timeline::INTEGER AS version_no,
       customer_name, email, phone, city_id, registration_date,
       valid_from,
       lead(valid_from) OVER timeline AS valid_to
FROM changes
WINDOW timeline AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
QUALIFY present
