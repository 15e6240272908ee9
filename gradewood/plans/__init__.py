"""Predefined queries over a data directory: each takes `(spark, data_dir)` and returns a DataFrame.

Queries that write tables or a model also take `output`, which defaults to a temporary location in
the shared checkpoint directory. Where a result can be expressed in plain SQL, a DuckDB reference
query is defined next to the Spark query, and the tests compare the two.
"""
