"""Column expressions: the wire format and the report lines."""
