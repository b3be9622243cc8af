"""Entry points for running every job and report against a directory of tables.

A plan takes ``(spark, data_dir)`` and returns a DataFrame. It never modifies ``data_dir``: any writes
go to a sandbox warehouse under ``spark.checkpoint.dir``, which makes the plan a dry run of the real
job. Each module has a companion ``<module>_sql`` with the equivalent queries in DuckDB SQL.
"""
