"""Compare the star and snowflake schemas by query results, performance and storage size."""
