"""Predefined queries over a data directory, each a function of (spark, data_dir) that returns a DataFrame.

``sources.tables.SCHEMAS`` defines the directory's tables. Unless a query states otherwise, rows with a null or
non-finite value are skipped, duplicate training pairs are averaged, and ids are compared bytewise. Queries that
write data take an ``output`` path, which defaults to a new location in the session's shared directory.

Each ``*_sql`` module is an unoptimised DuckDB SQL reference implementation of the corresponding PySpark module.
"""
