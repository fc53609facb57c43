"""Column expressions for wall-clock times, loosely typed values and JSON documents."""
