"""Column expressions used across the models, reports and loads."""
