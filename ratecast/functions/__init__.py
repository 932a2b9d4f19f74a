"""Column expressions used to build features and validate input."""
