"""Predefined queries over a dataset directory, each a function of ``(spark, data_dir)``.

Queries that involve stored tables run the real job against a temporary warehouse in the session's shared
scratch space, so the dataset is never modified. Each module has a companion ``<module>_sql`` with equivalent
DuckDB queries, which the tests use to compute expected results.
"""
