"""Named queries over a dataset directory. Each is a function ``(spark, data_dir) -> DataFrame``.

Each ``x_sql`` module holds the DuckDB reference SQL for the queries in module ``x``; the tests
compare their results.
"""
