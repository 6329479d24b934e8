"""Column expressions for safe casting, UTC time conversion, JSON type checks and message tags."""
