"""Domain-agnostic DataFrame operations that take column names and thresholds as parameters."""
