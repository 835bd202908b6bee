"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

They apply the library's operators and jobs to the tables in ``sources.datasets``. Queries that
write output use a new subdirectory of the session's shared checkpoint directory. Where plain SQL
can express the result, a ``*_SQL`` constant next to the function holds the equivalent DuckDB
query, and the tests compare the two.
"""
