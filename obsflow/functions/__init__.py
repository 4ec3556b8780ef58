"""Column expressions: code lookup, JSON message checks and time features."""
