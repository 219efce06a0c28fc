"""Spark ML models for match forecasts and team profiles."""
