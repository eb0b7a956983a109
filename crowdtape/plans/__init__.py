"""Predefined queries. Each takes `(spark, data_dir)` and runs with the standard study's configuration.

`data_dir` contains one `<table>.parquet` per input table and is read-only. Queries that modify
tables use a temporary store. Each module has a companion `*_sql` module with equivalent
DuckDB SQL, which the tests use as a reference implementation.
"""
