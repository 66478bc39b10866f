SELECT query_name,
       count(*) AS run_count,
       median(star_time_ms) AS star_median_ms,
       median(snowflake_time_ms) AS snowflake_median_ms,
       count(*) FILTER (star_time_ms > 0 AND star_time_ms < snowflake_time_ms) AS star_wins,
       CASE WHEN avg(star_time_ms) > 0
            THEN avg(snowflake_time_ms) / avg(star_time_ms) END AS ratio_of_means
FROM query_timings
WHERE isfinite(star_time_ms) AND isfinite(snowflake_time_ms)
GROUP BY query_name
