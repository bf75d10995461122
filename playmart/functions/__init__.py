"""Column expressions for timestamps, log events and JSON strings."""
