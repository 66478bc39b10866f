WITH RECURSIVE contacts AS (
    SELECT customer_id, translate(
        trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS contact
    FROM customers
    WHERE contains(email, '@')
    UNION ALL
    SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM customers
    WHERE length(digits) >= 7
),
spokes AS (SELECT customer_id, min(customer_id) OVER (PARTITION BY contact) AS hub FROM contacts),
links(customer_id, other) AS (FROM spokes UNION SELECT hub, customer_id FROM spokes),
reached(customer_id, origin) AS (
    SELECT customer_id, customer_id
    FROM customers
    WHERE customer_id NOT IN (SELECT customer_id FROM links WHERE other < customer_id)
    UNION
    SELECT other, origin FROM reached JOIN links USING (customer_id) WHERE origin < other
)
SELECT customer_id,
       min(origin) AS cluster_id,
       count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY customer_id
