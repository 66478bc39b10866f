"""A dimensional sales warehouse on Spark: generate, load, check, maintain and report."""
