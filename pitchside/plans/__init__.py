"""Predefined queries over a directory of source tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output also take an
``output_dir``, which defaults to a temporary directory in the cluster's shared directory.

The ``.sql`` file next to a query is its reference implementation in DuckDB SQL, and the tests
check that both return the same result. A ``.sql`` file may select from any other by name.
"""
