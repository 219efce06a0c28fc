"""Data quality checks on keys and columns, and audits of the weekly pulls."""
