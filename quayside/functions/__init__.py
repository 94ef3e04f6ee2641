"""Column expressions for identifiers, timestamps, JSON values and sizes."""
