"""Named queries over a data directory, each a function of ``(spark, data_dir)``.

Queries that write tables or run streaming jobs use a new directory under ``spark.checkpoint.dir``
and return the data they wrote. If a query can be expressed in SQL, a constant next to it holds a
straightforward reference implementation in DuckDB SQL, and the tests compare the two results.
"""
