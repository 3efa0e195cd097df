"""Data sources and sinks: table definitions, the store, input files and databases."""
