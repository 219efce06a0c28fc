"""Pre-match features, team ratings, forecasts and playing profiles."""
