"""Models trained on sales data. Each first reduces the sales to counts with standard aggregations."""
