"""Queries that parse and clean match data from provider responses and extracts."""
