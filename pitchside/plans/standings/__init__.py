"""League standings and analyses of table positions."""
