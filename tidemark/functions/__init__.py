"""Column expressions for identifiers, row keys, timestamps, delimited text and XML."""
