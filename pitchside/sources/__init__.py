"""Readers and writers: source tables, provider responses, CSV datasets and the table store."""
