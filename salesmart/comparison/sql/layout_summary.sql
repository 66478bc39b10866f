WITH runs AS (
    SELECT *, CASE WHEN star_time_ms > 0 THEN snowflake_time_ms / star_time_ms END AS ratio
    FROM query_timings
    WHERE isfinite(star_time_ms) AND isfinite(snowflake_time_ms)
)
SELECT count(*) AS query_count,
       avg(star_time_ms) AS star_mean_ms,
       avg(snowflake_time_ms) AS snowflake_mean_ms,
       median(star_time_ms) AS star_median_ms,
       median(snowflake_time_ms) AS snowflake_median_ms,
       count(*) FILTER (ratio > 1) AS star_wins,
       count(*) FILTER ((ratio > 1) IS NOT TRUE) AS snowflake_wins,
       avg(ratio) AS mean_ratio,
       (avg(ratio) - 1) * 100 AS improvement_pct,
       CASE WHEN avg(star_time_ms) > 0
            THEN avg(snowflake_time_ms) / avg(star_time_ms) END AS ratio_of_means
FROM runs
