"""Queries for draw and no-draw streaks."""
