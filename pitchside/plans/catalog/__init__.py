"""Competitions, seasons, team names and squad values."""
