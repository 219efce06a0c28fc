"""Staging and warehouse table definitions, load steps, views and data quality checks."""
