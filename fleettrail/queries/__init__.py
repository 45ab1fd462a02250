"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

A query that runs a job creates fresh targets in the shared scratch space and returns the job's
output. Each module has a companion ``*_sql`` module with the equivalent DuckDB SQL, used as an
independent check.
"""
