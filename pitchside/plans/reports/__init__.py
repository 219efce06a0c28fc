"""Draw, result and score reports for leagues and teams."""
