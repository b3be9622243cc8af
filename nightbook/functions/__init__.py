"""Column expressions shared by all jobs and reports, using only Spark built-in functions."""
