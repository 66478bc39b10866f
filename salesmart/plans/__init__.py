"""Reports that are defined once and run on either the star or the snowflake layout."""
