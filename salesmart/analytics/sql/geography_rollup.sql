WITH sales AS (
    FROM sales_facts
    JOIN customers USING (customer_id)
    JOIN cities USING (city_id)
    JOIN regions USING (region_id)
    JOIN countries USING (country_id)
),
totals(geo_level, place_id, place_name, parent_level, parent_id, total, n) AS (
    SELECT 'city', city_id, city_name, 'region', region_id, sum(total_amount), count(*)
    FROM sales GROUP BY ALL
    UNION ALL
    SELECT 'region', region_id, region_name, 'country', country_id, sum(total_amount), count(*)
    FROM sales GROUP BY ALL
    UNION ALL
    SELECT 'country', country_id, country_name, 'all', NULL, sum(total_amount), count(*)
    FROM sales GROUP BY ALL
    UNION ALL
    SELECT 'all', NULL, NULL, NULL, NULL, sum(total_amount), count(*)
    FROM sales
)
SELECT place.geo_level,
       place.place_id,
       place.place_name,
       place.total::DOUBLE AS total_sales,
       place.n AS transaction_count,
       CASE WHEN parent.total > 0 THEN place.total::DOUBLE / parent.total END AS share_of_parent
FROM totals place
LEFT JOIN totals parent
    ON parent.geo_level = place.parent_level
    AND parent.place_id IS NOT DISTINCT FROM place.parent_id
