"""Predefined queries with the signature `(spark, data_dir)`, where `data_dir` is the directory of a `Shop`.

They run the operators and jobs with the default settings and the windows in `standard`. Queries that persist tables
use `TableStore.of_session`. Each module has a matching `*_sql` module with equivalent plain SQL queries for DuckDB.
"""
