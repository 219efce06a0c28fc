"""Full and weekly loads, and their individual steps."""
