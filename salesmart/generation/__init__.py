"""Reproducible synthetic sales data of any size."""
