"""Analyses beyond the standard reports. Grouping by a parent-level id requires the snowflake."""
