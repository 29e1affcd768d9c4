"""Column expressions for the naming, asset and configuration rules."""
