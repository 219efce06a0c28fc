"""Warehouse dimensions, facts and views."""
