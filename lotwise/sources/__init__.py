"""Data sources and sinks: live APIs, the response archive, CSV files and SQL databases."""
