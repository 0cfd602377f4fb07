"""Column expressions for data cleaning, implemented with built-in Spark functions."""
