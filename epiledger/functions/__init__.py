"""Column expressions for daily reports, using only built-in Spark functions."""
