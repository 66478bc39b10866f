WITH runs AS (
    SELECT *, CASE WHEN star_time_ms > 0 THEN snowflake_time_ms / star_time_ms END AS ratio
    FROM query_timings
    WHERE isfinite(star_time_ms) AND isfinite(snowflake_time_ms)
)
SELECT timing_id,
       query_name,
       ratio,
       CASE WHEN ratio > 1 THEN 'star' ELSE 'snowflake' END AS winner,
       CASE WHEN ratio > 1 THEN ratio WHEN ratio > 0 THEN 1 / ratio END AS speedup
FROM runs
