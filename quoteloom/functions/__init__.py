"""Column expressions for timestamps, arrival order, validation and the two JSON wire formats."""
