WITH updates AS (
    SELECT geo_level AS level, op, changed_at, update_id, place_name AS name,
           CASE geo_level
               WHEN 'city' THEN city_id WHEN 'region' THEN region_id WHEN 'country' THEN country_id
           END AS id,
           CASE geo_level WHEN 'city' THEN region_id WHEN 'region' THEN country_id END AS parent
    FROM geography_updates
),
winners AS (
    FROM updates WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY level, id ORDER BY changed_at DESC, update_id DESC) = 1
),
given(level, id, name, parent) AS (
    SELECT 'city', * FROM cities
    UNION ALL SELECT 'region', * FROM regions
    UNION ALL SELECT 'country', *, NULL FROM countries
),
places(is_new, level, id, name, parent) AS (
    SELECT false, * FROM given
    UNION ALL SELECT true, * FROM given ANTI JOIN winners USING (level, id)
    UNION ALL SELECT true, level, id, name, parent FROM winners WHERE op <> 'delete'
),
whole_regions AS (
    SELECT is_new, r.id AS region_id, r.name AS region_name, c.name AS country_name
    FROM places r JOIN places c USING (is_new)
    WHERE r.level = 'region' AND c.level = 'country' AND r.parent = c.id
),
stored(is_new, layout, table_name, id, parent, city_name, region_name, country_name) AS (
    SELECT is_new, 'snowflake', 'dim_' || level, id, parent, if(level = 'city', name, NULL),
           if(level = 'region', name, NULL), if(level = 'country', name, NULL)
    FROM places
    UNION ALL
    SELECT is_new, 'star', 'dim_customer', customer_id, NULL, name, region_name, country_name
    FROM customers JOIN places ON level = 'city' AND id = city_id JOIN whole_regions USING (is_new)
    WHERE parent = region_id
    UNION ALL
    SELECT is_new, 'star', 'dim_salesperson', salesperson_id, NULL, NULL, region_name, country_name
    FROM sales_people JOIN whole_regions USING (region_id)
),
changes AS (
    SELECT layout, table_name,
           if(count(*) = 2, 'update', if(bool_or(is_new), 'insert', 'delete')) AS change_type,
           arg_max([city_name, region_name, country_name], is_new::INTEGER) AS names
    FROM stored
    GROUP BY layout, table_name, id
    HAVING count(DISTINCT json_array(parent, city_name, region_name, country_name)) = count(*)
)
SELECT layout, table_name, change_type,
       names[1] AS city_name, names[2] AS region_name, names[3] AS country_name,
       count(*) AS rewritten_rows
FROM changes
GROUP BY ALL
