"""Data sources and storage: databases, HTTP, date-partitioned files and the warehouse."""
